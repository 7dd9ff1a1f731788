"""Suggest known names for lookups that miss, such as a misspelt hashtag.

Two names are near each other if one inserted, removed or replaced character
turns one into the other.  Each name therefore gets a few *forms*, itself and
what is left without one of its characters, and near names share a form.  So an
equi-join on forms finds every near pair, without comparing all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of forms.  From 1 on, the kind is the place of a character left out on both sides.
EXACT, WHOLE, SHORTENED = -2, 0, -1


def _shorter(name: Column) -> Column:
    """(kind, form) without each character in turn; kind is the character's place."""
    places = F.filter(F.sequence(F.lit(0), F.length(name)), lambda i: i > 0)
    return F.transform(places, lambda i: _form(i, F.concat(F.left(name, i - 1), F.substring(name, i + 1, F.length(name)))))


def _form(kind: int | Column, form: Column) -> Column:
    return F.struct((kind if isinstance(kind, Column) else F.lit(kind)).alias("kind"), form.alias("form"))


def _of_kind(kind: int, forms: Column) -> Column:
    return F.transform(forms, lambda f: _form(kind, f["form"]))


def asked_name(args: str | Column) -> Column:
    """What a client probably typed: lower case, without outer spaces and one leading # or @."""
    return F.regexp_replace(F.trim(F.lower(args)), "^[#@]", "")


def nearest_names(asked: DataFrame, names: DataFrame) -> DataFrame:
    """The likeliest name for each lookup: (scope, args, known, suggestion).

    ``asked`` has columns (scope, args), ``names`` (scope, name, weight) with each name
    once; only names of the same scope are suggested.  ``known`` says that args is a name
    as it stands.  The suggestion equals args but for case and decoration, or else is
    one character off; of several, the heaviest wins, then the first by code points.
    Lookups that are near no name, null ones among them, get no row.

    Names are the large side.  Their forms are shuffled only if the distinct lookups
    are too many to be broadcast, by their measured size.
    """
    typed, written = asked_name("args"), F.lower("name")
    wanted = F.when(typed == "", F.array(_form(EXACT, F.col("args")))).otherwise(F.concat(
        F.array(_form(EXACT, F.col("args")), _form(WHOLE, typed), _form(SHORTENED, typed)),
        _of_kind(WHOLE, _shorter(typed)), _shorter(typed)))
    offered = F.concat(F.array(_form(EXACT, F.col("name")), _form(WHOLE, written)),
                       _of_kind(SHORTENED, _shorter(written)), _shorter(written))
    lookups = asked.where("args IS NOT NULL").select("scope", "args").distinct()
    pairs = lookups.select("scope", "args", F.inline(wanted)).join(
        names.select("scope", "name", "weight", F.inline(offered)), ["scope", "kind", "form"])
    off = (asked_name("args") != F.lower("name")).alias("off")
    best = F.min(F.struct(off, (-F.col("weight")).alias("lightness"), "name"))
    return pairs.groupBy("scope", "args").agg(
        F.bool_or(F.col("kind") == EXACT).alias("known"), best["name"].alias("suggestion"))
