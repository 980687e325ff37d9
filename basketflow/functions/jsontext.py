"""Strict reading of JSON objects: text that is not exactly one valid object counts as no object."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Spark's JSON reader is lenient by default; these forms are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """``text`` if it is one whole JSON object and nothing else; NULL otherwise.

    Spark reads the first JSON value of a text and ignores what follows, so the text is read inside
    others that it would have to end by itself to hide something. As the first of two array elements it
    must be whole. Text that holds a ``]`` could end that array; such text must also be the only entry
    of an object, which a ``]`` can't end.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT)
    entry = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT)
    return F.when(text.rlike(r"^\s*\{") & (F.size(pair) == 2) & (~text.contains("]") | (F.size(entry) == 1)), text)
