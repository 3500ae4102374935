"""The wire format: one flat JSON object per event, every value a JSON string.

Encoding keeps text fields exactly (JSON escaping only), writes whole numbers
as plain digits and doubles as plain decimals that read back to the same
double.  Null fields are left out.  Decoding accepts string or bare-number
values, a number as exactly the text that was sent, and sets aside anything that
is not one complete JSON object or has a field of another type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.schemas import WIRE_FIELDS

# Closes the list that a message is parsed in; shows that nothing ended the list before.
END = "_end"

DECODE_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType(), True) for name in [*WIRE_FIELDS, END]]))

# Blank characters allowed around a JSON value.
JSON_BLANKS = " \t\r\n"

# A whole JSON string, and a JSON number that ends a value.
JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A character that JSON allows nowhere unescaped.
MARK = "\x01"


def plain_decimal(x: Column) -> Column:
    """A double as decimal text without exponent that parses back to the same double.

    The double's own text has all the digits it needs; where that has an exponent, the
    decimal point is moved by it.  Exact for every finite double.
    """
    text = x.cast("string")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", ""), r"[-.]", "")
    exponent = F.coalesce(F.substring_index(text, "E", -1).try_cast("int"), F.lit(0))
    whole = F.substring(F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0"), F.lit(1), exponent + 1)
    rest = F.substr(digits, exponent + 2)
    moved = F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)).otherwise(
        F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise("")))
    return F.when(text.contains("E"), F.concat(F.when(x < 0, "-").otherwise(""), moved)).otherwise(text)


def wire_text_fields(typed: bool) -> list[Column]:
    """The nine wire fields as text columns, from typed or from text rows."""
    cols = []
    for name in WIRE_FIELDS:
        c = F.col(name)
        if typed and name in ("time", "activity_group_id"):
            c = c.cast("string")
        elif typed and name in ("lat", "lon"):
            c = plain_decimal(c)
        cols.append(c.alias(name))
    return cols


def encode_event(typed: bool = True) -> Column:
    """JSON object text of the nine wire fields; null fields are absent."""
    return F.to_json(F.struct(*wire_text_fields(typed)))


def quote_numbers(value: Column) -> Column:
    """JSON text with its bare numbers as strings, so that a parser keeps every digit; other text stays as it is.

    Whole strings are stepped over, so digits inside them are never taken for numbers.
    """
    tokens = F.regexp_replace(value, F.lit(rf"(?s)({JSON_STRING})|({JSON_NUMBER})(?=\s*[,}}\]])"), F.lit(f"$1{MARK}$2{MARK}"))
    quoted = F.translate(F.replace(tokens, F.lit(MARK * 2), F.lit("")), MARK, '"')
    return F.when(value.rlike(r":\s*[-0-9]") & ~value.contains(MARK), quoted).otherwise(value)


def _has_other_types(value: Column) -> Column:
    """True when a wire field of the JSON object is true, false, an object or a list; never null.

    Hardly any message has the characters of such a value, so hardly any is parsed for it.
    """
    parsed = F.try_parse_json(value)
    kinds = [F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant")) for name in WIRE_FIELDS]
    other = reduce(lambda a, b: a | b, [F.coalesce(kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False)) for kind in kinds])
    return F.when(value.rlike(r"(?s)true|false|\[|\{.*\{"), other).otherwise(False)


def _parse(value: Column) -> Column:
    """The JSON objects in ``value``, then an end mark: array of structs of text fields, null if malformed.

    A missing key or JSON null is null.
    """
    listed = F.concat(F.lit("["), quote_numbers(value), F.lit(f',{{"{END}":"."}}]'))
    return F.from_json(listed, DECODE_SCHEMA, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _is_one_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one complete JSON object whose wire fields are strings, numbers or null; never null."""
    body = F.btrim(value, F.lit(JSON_BLANKS))
    shaped = body.startswith("{") & body.endswith("}")
    whole = shaped & (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END].isNotNull()
    return F.coalesce(whole & ~_has_other_types(value), F.lit(False))


def decoded_fields(frame, value: str = "value", prefix: str = "", keep: list[str] | None = None):
    """``frame`` with the wire fields of ``value`` as text columns and ``<prefix>ok``.

    The value is parsed inside a one-row generator: filters on the fields
    cannot be pushed below a generator, so the optimizer never copies the
    parse into each condition that reads a field, and each value is parsed
    once per row.
    """
    keep = list(frame.columns) if keep is None else keep
    one = F.struct(_parse(F.col(value)).alias("_parsed"), F.col(value).alias("_raw"))
    parsed = frame.select(*keep, F.inline(F.array(one)))
    fields = [F.get(F.col("_parsed"), F.lit(0))[name].alias(prefix + name) for name in WIRE_FIELDS]
    return parsed.select(*keep, *fields, _is_one_object(F.col("_raw"), F.col("_parsed")).alias(prefix + "ok"))
