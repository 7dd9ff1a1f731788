"""Column-level functions: pure Spark expressions, evaluated in whole-stage codegen."""

from plumage.functions.scalar import (
    divide_as_double,
    follower_class,
    full_match,
    number_or_null,
    split_literal,
    to_upper,
    tokens,
    with_default,
)

__all__ = [
    "divide_as_double",
    "follower_class",
    "full_match",
    "number_or_null",
    "split_literal",
    "to_upper",
    "tokens",
    "with_default",
]
