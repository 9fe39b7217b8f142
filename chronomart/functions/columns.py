"""Scalar column builders.

Every function returns a ``Column`` made of built-in Spark expressions, so the
work stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Money types used throughout the warehouse.
USD = DecimalType(18, 6)
RATE = DecimalType(12, 6)

# Text written in place of a NULL part when a surrogate key is hashed.
NULL_KEY_PART = "_null_key_part_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_null(data_type: DataType | str) -> Column:
    """A NULL literal of a given type, used to align union branches."""
    return F.lit(None).cast(data_type)


def namespaced_key(prefix: str, source_id: Column | str) -> Column:
    """``prefix:id``; a NULL id gives NULL, as text concatenation does."""
    return F.concat(F.lit(prefix + ":"), _col(source_id))


def order_line_key(prefix: str, *parts: Column | str) -> Column:
    """``prefix:part1:part2...`` with every part written as text."""
    pieces: list[Column] = [F.lit(prefix)]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def address_label(*parts: Column | str) -> Column:
    """Concatenate text where NULL parts count as empty text.

    Literal separators are passed as ``F.lit`` parts, so they stay even when
    the value beside them is NULL: (NULL, ", ", "SP", ", BRA") gives ", SP, BRA".
    """
    return F.concat_ws("", *[_col(p) for p in parts])


def source_id_fallback(source_id: Column | str, natural_key: Column | str) -> Column:
    """The given id, else the second ':'-separated field of the natural key.

    A key without ':' yields the empty string.
    """
    return F.coalesce(_col(source_id), F.split_part(_col(natural_key), F.lit(":"), F.lit(2)))


def source_priority(source_system: Column | str, ranking: Mapping[str, int]) -> Column:
    """Rank of a source system for breaking ties between equally new rows."""
    c = _col(source_system)
    expr = None
    for name, rank in ranking.items():
        expr = F.when(c == F.lit(name), F.lit(rank)) if expr is None else expr.when(c == F.lit(name), F.lit(rank))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def gross_line_amount(price: Column | str, freight: Column | str) -> Column:
    """Line amount of a marketplace item: price plus freight, exact."""
    return _col(price) + _col(freight)


def net_line_amount(sales: Column | str, discount: Column | str) -> Column:
    """Line amount of a flat order: sales net of the discount fraction.

    The sales figure is already the line total, so it is not multiplied by
    quantity.  The product is exact at six places.
    """
    return (_col(sales) * (F.lit(Decimal(1)) - _col(discount))).cast(USD)


def convert_currency(amount: Column | str, local_per_usd: Column | str) -> Column:
    """Divide a local amount by a local-per-USD rate, rounded half up to 6 places.

    The quotient of (13,2) by (12,6) decimals carries 15 places, and the single
    cast to ``decimal(18,6)`` rounds half up.  A zero rate gives NULL.
    """
    return F.try_divide(_col(amount), _col(local_per_usd)).cast(USD)


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the parts as text joined by '-', NULL parts replaced by a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def instant_to_local(ts: Column | str) -> Column:
    """An instant as zone-free wall-clock time of the session zone (UTC)."""
    return _col(ts).cast("timestamp_ntz")


def date_to_utc_instant(day: Column | str) -> Column:
    """A calendar day read as midnight of the session zone (UTC)."""
    return _col(day).cast("timestamp")


def timestamp_text(ts: Column | str) -> Column:
    """Text of a timestamp as ``yyyy-MM-dd HH:mm:ss``, a non-zero fraction as ``.f``.

    Trailing zeros of the fraction are dropped, and the dot with them when the
    fraction is zero: 08:00:00.120000 is written 08:00:00.12.
    """
    return F.regexp_replace(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0+$", "")


def version_id(natural_key: Column | str, valid_from: Column | str) -> Column:
    """Id of a history version: MD5 hex of ``key|valid_from as text``."""
    return F.md5(F.concat(_col(natural_key), F.lit("|"), timestamp_text(valid_from)))


def date_id(day: Column | str) -> Column:
    """Integer day key such as 20240115."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_bucket(ts: Column | str) -> Column:
    """First day of the month of the session-zone date of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Calendar attributes of a day; the week starts on Sunday = 0."""
    d = _col(day)
    return {
        "year_number": F.year(d).cast("int"),
        "quarter_of_year": F.quarter(d).cast("int"),
        "month_of_year": F.month(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "date_id": date_id(d),
        "day_of_week": (F.dayofweek(d) - 1).cast("int"),
    }


def packed(text: Column | str) -> Column:
    """Text as bytes that cost less to shuffle: a lower-case hex digest of 32 digits after the prefix takes 16 bytes.

    Equal bytes mean equal texts, so packed keys can be joined.  Other texts are kept as they
    are behind a marker byte.  ``unpacked`` gives the text back.
    """
    t = _col(text)
    start = F.instr(t, ":")  # 0 without a prefix
    digest = F.substring(t, start + 1, F.lit(32))
    rest = F.concat(F.char(start + 1), F.substring(t, F.lit(1), start), F.substring(t, start + 33, F.length(t)))
    fits = (start < 100) & digest.rlike("^[0-9a-f]{32}$")
    return F.when(fits, F.concat(F.unhex(F.lit("01")), F.unhex(digest), rest.cast("binary"))).otherwise(F.concat(F.unhex(F.lit("00")), t.cast("binary")))


def unpacked(data: Column | str) -> Column:
    """The text that ``packed`` was given."""
    b = _col(data)
    rest = F.substring(b, 18, 2**31 - 1).cast("string")
    start = F.ascii(rest) - 1
    text = F.concat(F.substring(rest, F.lit(2), start), F.lower(F.hex(F.substring(b, 2, 16))), F.substring(rest, start + 2, F.length(rest)))
    return F.when(F.substring(b, 1, 1) == F.unhex(F.lit("01")), text).otherwise(F.substring(b, 2, 2**31 - 1).cast("string"))


def pack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the named text columns packed for the shuffles that follow; columns it lacks are skipped."""
    return df.withColumns({c: packed(c) for c in columns if c in df.columns})


def unpack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with columns packed by ``pack_keys`` as text again."""
    return df.withColumns({c: unpacked(c) for c in columns if c in df.columns})


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of a row, null positions included."""
    row = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.xxhash64(*row), F.xxhash64(F.lit("second"), *reversed(row))
