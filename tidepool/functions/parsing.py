"""Column expressions that turn raw message text into typed fields.

All parsing stays inside Catalyst expressions (regular expressions, splits,
JSON and variant functions), so it is code-generated and runs in the scan
stage; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed around comma-separated fields: space, tab, LF, CR, FF, VT.
WHITESPACE = " \t\n\r\f\u000b"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def trim_ws(col: Column) -> Column:
    """Trim white space, including a trailing carriage return, from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def trim_spaces(col: Column) -> Column:
    return F.btrim(col, F.lit(" "))


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Integer of ASCII digits with an optional sign; null if not one or out of range.

    A plain cast would also accept surrounding blanks and decimal points, so
    the text is checked against a pattern before the (overflow-safe) cast.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def csv_fields(value: Column) -> Column:
    """Split on every comma, keeping empty trailing fields; no quoting rules."""
    return F.split(value, ",", -1)


# The parsers below work in stages of projections. A field that later steps
# use several times (the split, a trimmed field, the parsed document) is
# computed in its own projection; Catalyst does not merge projections when
# that would evaluate a costly expression more than once per row.

def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])


def with_sensor_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ok, id, vc, ts`` parsed from ``id,vc,ts`` text in column ``value``.

    A line parses when it has exactly three comma-separated fields and,
    trimmed of white space, the id is non-empty, vc fits an int and ts fits
    a bigint. Fields of lines that do not parse are null.
    """
    df = _stage(df, _f=csv_fields(F.col(value)))
    df = _stage(df, _n=F.size("_f"), _a=trim_ws(F.get("_f", 0)), _b=trim_ws(F.get("_f", 1)),
                _c=trim_ws(F.get("_f", 2)))
    df = _stage(df, _vc=strict_int(F.col("_b"), "int"), _ts=strict_int(F.col("_c"), "bigint"))
    ok = F.coalesce((F.col("_n") == 3) & (F.length("_a") > 0) & F.col("_vc").isNotNull() & F.col("_ts").isNotNull(),
                    F.lit(False))
    df = _stage(df, ok=ok)
    df = _stage(df, id=F.when(F.col("ok"), F.col("_a")), vc=F.when(F.col("ok"), F.col("_vc")),
                ts=F.when(F.col("ok"), F.col("_ts")))
    return df.drop("_f", "_n", "_a", "_b", "_c", "_vc", "_ts")


def with_stock_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ok, stock_code, stock_name, vol`` parsed from ``stock_code,stock_name,vol`` text.

    Fields are trimmed of spaces; code and name must be non-empty and vol an
    integer of ASCII digits with optional sign. Codes stay text, so leading
    zeros are kept.
    """
    df = _stage(df, _f=csv_fields(F.col(value)))
    df = _stage(df, _n=F.size("_f"), _a=trim_spaces(F.get("_f", 0)), _b=trim_spaces(F.get("_f", 1)),
                _c=trim_spaces(F.get("_f", 2)))
    df = _stage(df, _vol=strict_int(F.col("_c"), "bigint"))
    ok = F.coalesce((F.col("_n") == 3) & (F.length("_a") > 0) & (F.length("_b") > 0) & F.col("_vol").isNotNull(),
                    F.lit(False))
    df = _stage(df, ok=ok)
    df = _stage(df, stock_code=F.when(F.col("ok"), F.col("_a")), stock_name=F.when(F.col("ok"), F.col("_b")),
                vol=F.when(F.col("ok"), F.col("_vol")))
    return df.drop("_f", "_n", "_a", "_b", "_c", "_vol")


def with_trade_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ok, symbol, volume`` parsed from a JSON trade message.

    Valid: a JSON object whose ``symbol`` is a string and whose ``volume`` is
    a 64-bit integer, written as a number without fraction or exponent or as
    a string of ASCII digits with optional sign. The variant parser decides
    whether the text is one JSON object and what type each field has; the
    JSON reader returns the field's exact text, so ``12.0`` is told apart
    from ``12``.
    """
    df = _stage(df, _doc=F.try_parse_json(F.col(value)),
                _raw=F.from_json(F.col(value), "symbol string, volume string").getField("volume"))
    df = _stage(df, _obj=F.schema_of_variant(F.col("_doc")).startswith("OBJECT"),
                _st=F.schema_of_variant(F.try_variant_get(F.col("_doc"), "$.symbol", "variant")),
                _vt=F.schema_of_variant(F.try_variant_get(F.col("_doc"), "$.volume", "variant")),
                _sym=F.try_variant_get(F.col("_doc"), "$.symbol", "string"))
    number_ok = ~F.col("_vt").isin("STRING", "VOID") & F.col("_raw").rlike(r"^-?[0-9]+\z")
    string_ok = (F.col("_vt") == "STRING") & F.col("_raw").rlike(SIGNED_DIGITS)
    df = _stage(df, _vol=F.when(number_ok | string_ok, F.col("_raw").try_cast("bigint")))
    df = _stage(df, ok=F.coalesce(F.col("_obj") & (F.col("_st") == "STRING") & F.col("_vol").isNotNull(),
                                  F.lit(False)))
    df = _stage(df, symbol=F.when(F.col("ok"), F.col("_sym")), volume=F.when(F.col("ok"), F.col("_vol")))
    return df.drop("_doc", "_raw", "_obj", "_st", "_vt", "_sym", "_vol")


def int_text(col: Column) -> Column:
    """Decimal text of an integer column, minus sign when negative, null kept."""
    return col.cast("string")


def pmod2_parity(col: Column) -> Column:
    """'even' or 'odd' from the non-negative remainder modulo 2; null stays null."""
    return F.when(F.pmod(col, F.lit(2)) == 0, F.lit("even")).when(col.isNotNull(), F.lit("odd"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose ``ok`` is true, without parsing twice.

    A filter on ``ok`` would be pushed below the parsing projections with the
    whole parser inlined into its condition, so every line would be parsed
    once for the filter and again for the fields. Passing the parsed rows
    through a one-row generator first keeps the filter above the parse.
    """
    fixed = parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))
    return fixed.filter(F.col("ok"))


def millis_text(ms: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Milliseconds since the epoch as local date-time text without the fraction."""
    return F.date_format(F.timestamp_millis(ms), fmt)


def seconds_to_millis(seconds: Column) -> Column:
    return seconds.cast("long") * 1000
