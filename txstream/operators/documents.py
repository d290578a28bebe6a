"""Transactions as search documents and as topic messages; reindexing; index audits.

A document is the wire record as compact JSON under its transaction id, with
``transactionDate`` as epoch milliseconds and null fields written out. Reindexing
reads each document as a VARIANT, so every field keeps its JSON type, and a
rewrite is applied to the document as a ``map<string, variant>``; fields the
rewrite does not touch are copied as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txstream.functions.time import epoch_millis, iso_utc_text, readable_text, wire_text
from txstream.schema import COLUMN_OF, KEYED_TX_COLUMNS, WIRE_FIELDS, WIRE_NAMES

_DEFAULT_NUMBERS = {"product_price": 0.0, "product_quantity": 0, "total_amount": 0.0}

# Spellings of a document's transactionDate, as counted by the date audit.
READABLE_DATE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9+/_:-]* [0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _wire_struct(tx: DataFrame, date: Callable[[Column], Column], zero_numbers: bool) -> Column:
    fields = []
    for wire, column, _ in WIRE_FIELDS:
        value = F.col(column)
        if column == "transaction_date":
            value = date(value)
        elif zero_numbers and column in _DEFAULT_NUMBERS:
            value = F.coalesce(value, F.lit(_DEFAULT_NUMBERS[column]))
        fields.append(value.alias(wire))
    return F.struct(*fields)


def encode_documents(tx: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, doc)``: one JSON document per row, keyed by transaction id.

    The date is epoch milliseconds, null texts and dates are written as null, and
    null numbers as 0, as a record with primitive number fields would be.
    Columns named in ``keep`` are carried along.
    """
    doc = F.to_json(_wire_struct(tx, epoch_millis, True), {"ignoreNullFields": "false"})
    return tx.select(F.col("transaction_id").alias("doc_id"), doc.alias("doc"), *keep)


def encode_messages(tx: DataFrame) -> DataFrame:
    """``(msg_key, msg_value)``: the producer's wire format, keyed by transaction id.

    The key is the id as UTF-8 bytes; the body is UTF-8 JSON with the date as
    ``yyyy-MM-ddTHH:mm:ss.SSSSSS+0000`` text and nulls written as null.
    """
    body = F.to_json(_wire_struct(tx, wire_text, False), {"ignoreNullFields": "false"})
    return tx.select(
        F.encode(F.col("transaction_id"), "UTF-8").alias("msg_key"),
        F.encode(body, "UTF-8").alias("msg_value"),
    )


def _as_map(source_json: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(source_json), "$", "map<string,variant>")


def _is_number(v: Column) -> Column:
    return _is_integer(v) | F.schema_of_variant(v).rlike(r"^(DOUBLE|FLOAT|DECIMAL)")


def json_number(source_json: Column, field: str) -> Column:
    """A document's ``field`` as a double; null where it is missing or no JSON number."""
    value = F.try_variant_get(F.try_parse_json(source_json), f"$.{field}", "variant")
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double"))


def _as_millis(v: Column) -> Column:
    """A numeric VARIANT as whole epoch milliseconds, null when out of range."""
    from txstream.functions.time import MAX_EPOCH_MILLIS

    number = F.try_variant_get(v, "$", "double")
    return F.when(F.abs(number) <= F.lit(MAX_EPOCH_MILLIS), F.floor(number).cast("bigint"))


def _is_integer(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def reindex(docs: DataFrame, rewrite: Callable[[Column, Column], Column]) -> DataFrame:
    """Copy ``(doc_id, source_json)`` applying ``rewrite(field, value)`` to every field.

    ``rewrite`` receives the field name and its VARIANT value and returns the new
    VARIANT value. Documents that are not JSON objects are copied unchanged.
    """
    as_map = _as_map(F.col("source_json"))
    rewritten = F.to_json(F.transform_values(as_map, rewrite))
    return docs.select("doc_id", F.coalesce(rewritten, F.col("source_json")).alias("source_json"))


def split_documents(docs: DataFrame, parts: Callable[[Column], Column]) -> DataFrame:
    """Copy ``(doc_id, source_json)``, making none, one or several documents of each.

    ``parts`` receives the document's JSON text and returns an array of JSON texts. An empty or null array
    drops the document, and null parts are left out. A document that stays one keeps its id; the parts of
    others are numbered, as ``<id>/1``, ``<id>/2``. An id that already ends in such a number and isn't split
    gets ``/0``, so that different documents never meet under one id.
    """
    found = docs.select("doc_id", F.filter(parts(F.col("source_json")), lambda part: part.isNotNull()).alias("_parts"))
    cut = found.select("doc_id", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("_place", "source_json"))
    new_id = (
        F.when(F.col("_n") > 1, F.concat("doc_id", F.lit("/"), (F.col("_place") + 1).cast("string")))
        .when(F.col("doc_id").rlike("/[0-9]+$"), F.concat("doc_id", F.lit("/0")))
        .otherwise(F.col("doc_id"))
    )
    return cut.select(new_id.alias("doc_id"), "source_json")


PRODUCT_FIELDS = ["productId", "productName", "productCategory", "productBrand", "productPrice"]


def product_and_sale_parts(source_json: Column) -> Column:
    """A sale document as two: its product, and the rest of the sale with the product's id.

    Text that is not a JSON object gives none; a document without any product field gives the sale alone.
    """
    fields = _as_map(source_json)

    def some(keep: Callable[[Column], Column]) -> Column:
        kept = F.map_filter(fields, lambda name, _: keep(name))
        return F.when(F.size(kept) > 0, F.to_json(kept))

    product = some(lambda name: name.isin(PRODUCT_FIELDS))
    sale = some(lambda name: ~name.isin(PRODUCT_FIELDS[1:]))
    return F.when(fields.isNotNull(), F.array(product, sale))


def _epoch_date_rewrite(formatter: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    def rewrite(field: Column, value: Column) -> Column:
        millis = _as_millis(value)
        converted = formatter(F.timestamp_millis(millis)).cast("variant")
        return F.when(
            (field == F.lit("transactionDate")) & _is_number(value) & millis.isNotNull(), converted
        ).otherwise(value)

    return rewrite


def reindex_dates(docs: DataFrame, formatter: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """Rewrite every numeric ``transactionDate`` (epoch ms) as text made by ``formatter``.

    Returns the new index and the ids of documents whose date was not a number
    (missing, null or text) and was therefore copied unchanged.
    """
    new_index = reindex(docs, _epoch_date_rewrite(formatter))
    date = F.variant_get(F.try_parse_json(F.col("source_json")), "$.transactionDate", "variant")
    converted = _is_number(date) & _as_millis(date).isNotNull()
    unconverted = docs.filter(~F.coalesce(converted, F.lit(False))).select(
        "doc_id", date_format_class(F.col("source_json")).alias("date_format")
    )
    return new_index, unconverted


def reindex_readable_date(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Epoch-ms dates become ``EEE MMM dd HH:mm:ss zzz yyyy`` text in UTC."""
    return reindex_dates(docs, readable_text)


def reindex_iso_date(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Epoch-ms dates become ``yyyy-MM-ddTHH:mm:ss`` text in UTC."""
    return reindex_dates(docs, iso_utc_text)


def date_format_class(source_json: Column) -> Column:
    """How a document writes ``transactionDate``."""
    doc = F.try_parse_json(source_json)
    date = F.variant_get(doc, "$.transactionDate", "variant")
    text = F.try_variant_get(date, "$", "string")
    kind = F.schema_of_variant(date)
    return (
        F.when(doc.isNull() | date.isNull(), F.lit("missing"))
        .when(F.is_variant_null(date), F.lit("null"))
        # A number with a fraction of zero has the type of a short decimal; an integer has it only beyond 18 digits.
        .when(_is_integer(date) & ~kind.rlike(r"^DECIMAL\((\d|1[0-8]),"), F.lit("epoch_millis"))
        .when(_is_number(date), F.lit("other_number"))
        .when((kind == "STRING") & text.rlike(READABLE_DATE), F.lit("readable_text"))
        .when((kind == "STRING") & text.rlike(ISO_DATE), F.lit("iso_text"))
        .when(kind == "STRING", F.lit("other_text"))
        .otherwise(F.lit("other_value"))
    )


def date_format_audit(docs: DataFrame) -> DataFrame:
    """Documents per spelling of ``transactionDate``."""
    return docs.groupBy(date_format_class(F.col("source_json")).alias("date_format")).agg(
        F.count(F.lit(1)).alias("documents")
    )


PAGE_SIZE = 10


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by id, with the part of the order that each fell into and its place there.

    Parts are numbered as the sort is dealt to tasks, so the result has to be written before it is used.
    """
    part = F.spark_partition_id().cast("long")
    place = F.monotonically_increasing_id() - F.shiftleft(part, 33)
    return docs.select("doc_id", "source_json").orderBy("doc_id").select("*", part.alias("part"), place.alias("place"))


def all_pages(ordered: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Page and position, from 1, of every document of a written table made by ``in_order``.

    Places are counted on from one part to the next; only the parts' sizes are brought together.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("place")
    page, position = F.floor(number / size) + 1, (number % size + 1).cast("int")
    return ordered.join(starts, "part").select("doc_id", page.alias("page"), position.alias("position"), "source_json")


def first_page(docs: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """A match-all search's first page: ``size`` whole documents, lowest ids first."""
    return docs.select("doc_id", "source_json").orderBy("doc_id").limit(size)


def _fields(source_json: Column) -> Column:
    """A document's fields in a form that compares: by name, numbers as doubles, all else as JSON text."""
    values = F.transform_values(
        _as_map(source_json),
        lambda _, v: F.when(_is_number(v), F.struct(F.try_variant_get(v, "$", "double").alias("number"), F.lit(None).cast("string").alias("text")))
        .otherwise(F.struct(F.lit(None).cast("double").alias("number"), F.coalesce(F.to_json(v), F.lit("null")).alias("text"))),
    )
    return F.sort_array(F.map_entries(values))


def index_repairs(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """The writes and deletions that make ``docs`` hold exactly the documents of ``stored``.

    ``docs`` is ``(doc_id, doc_version, source_json)``. Documents are compared field by field: order, spacing
    and the spelling of numbers do not matter, a missing field is not a null one. Returns ``doc_id``,
    ``action`` (``index`` or ``delete``), the new ``doc_version`` and ``source_json``; both are null for a
    deletion. Ids in line have no row.
    """
    wanted = encode_documents(stored).withColumnRenamed("doc", "_wanted")
    both = wanted.join(docs.select("doc_id", "doc_version", "source_json"), "doc_id", "full_outer")
    delete = F.col("_wanted").isNull()
    differs = delete | ~_fields(F.col("_wanted")).eqNullSafe(_fields(F.col("source_json")))
    return both.filter(differs).select(
        "doc_id",
        F.when(delete, F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        F.when(~delete, F.coalesce("doc_version", F.lit(0)) + 1).cast("long").alias("doc_version"),
        F.col("_wanted").alias("source_json"),
    )


def reindexed_changes(copy: DataFrame, source: DataFrame) -> DataFrame:
    """What an index copied earlier with ISO dates lacks of ``source``: documents ``added`` or ``changed`` since.

    Documents are compared field by field, as they would be written to the copy. Returns ``doc_id, change,
    source_json``, the document as the copy should hold it.
    """
    wanted, _ = reindex_iso_date(source)
    both = wanted.join(copy.select("doc_id", F.col("source_json").alias("_held"), F.lit(True).alias("_known")), "doc_id", "left")
    added = F.col("_known").isNull()
    # Most documents are still written as they were; only others are parsed. Text that is no JSON object has no fields.
    same_fields = F.coalesce(_fields(F.col("source_json")) == _fields(F.col("_held")), F.lit(False))
    in_line = F.col("source_json").eqNullSafe(F.col("_held")) | same_fields
    change = F.when(added, "added").otherwise("changed")
    return both.where(added | ~in_line).select("doc_id", change.alias("change"), "source_json")


def apply_repairs(docs: DataFrame, repairs: DataFrame) -> DataFrame:
    """``docs`` after the writes and deletions of :func:`index_repairs`."""
    columns = ["doc_id", "doc_version", "source_json"]
    untouched = docs.select(*columns).join(repairs.select("doc_id"), "doc_id", "left_anti")
    return untouched.unionByName(repairs.filter(F.col("action") == "index").select(*columns))


def reconcile(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids only in the table, only in the index, or in both with differing fields."""
    doc = F.try_parse_json(F.col("source_json"))
    fields = {}
    for wire, column, kind in WIRE_FIELDS:
        raw = F.try_variant_get(doc, f"$.{wire}", "variant")
        # A text that spells a number is no number, and the other way round.
        fields[column] = F.struct(
            F.when(raw.isNull() | F.is_variant_null(raw), "null")
            .when(_is_number(raw), "number")
            .when(F.schema_of_variant(raw) == "STRING", "text")
            .otherwise("other")
            .alias("kind"),
            F.try_variant_get(raw, "$", "string" if kind == "text" else "double").alias("value"),
        )
    index_side = docs.select(
        F.col("doc_id").alias("transaction_id"),
        F.lit(True).alias("_in_index"),
        *[v.alias(f"_d_{c}") for c, v in fields.items()],
    )
    table_side = stored.select(
        F.col("transaction_id"),
        F.lit(True).alias("_in_table"),
        *[F.col(c).alias(f"_t_{c}") for c in KEYED_TX_COLUMNS],
    )
    both = table_side.join(index_side, "transaction_id", "full_outer")
    diffs = []
    for column in sorted(COLUMN_OF.values()):
        t = F.col(f"_t_{column}")
        d = F.col(f"_d_{column}")
        if column == "transaction_date":
            t = epoch_millis(t)
        is_text = column not in ("transaction_date", "product_price", "product_quantity", "total_amount")
        equal = (d["kind"] == ("text" if is_text else "number")) & (t.cast("string" if is_text else "double") == d["value"])
        same = F.when(d["kind"] == "null", t.isNull()).otherwise(F.coalesce(equal, F.lit(False)))
        diffs.append(F.when(~same, F.lit(column)))
    differing = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    status = (
        F.when(F.col("_in_index").isNull(), F.lit("table_only"))
        .when(F.col("_in_table").isNull(), F.lit("index_only"))
        .when(F.size(differing) > 0, F.lit("differs"))
    )
    empty = F.array().cast("array<string>")
    return (
        both.select(
            "transaction_id",
            status.alias("status"),
            F.when(status == "differs", differing).otherwise(empty).alias("differing_fields"),
        )
        .filter(F.col("status").isNotNull())
    )


WHOLE_NUMBER_LIMIT = 2**31
_NUMBER_FIELDS = ("productPrice", "totalAmount")


def misfit_fields(source_json: Column) -> Column:
    """The fields of a document that don't fit the index's field types, sorted; null if it is no JSON object.

    Prices and amounts are numbers, a quantity is a whole number of 32 bits, the date is a whole number or ISO
    text that names a real time, and the other fields of a sale are texts. Null, missing and unknown fields fit.
    """
    document = F.try_parse_json(source_json)

    def fits(field: str) -> Column:
        value = F.try_variant_get(document, f"$.{field}", "variant")
        number, text = F.try_variant_get(value, "$", "double"), F.try_variant_get(value, "$", "string")
        whole = _is_number(value) & (number == F.floor(number))
        is_text = F.schema_of_variant(value) == "STRING"
        if field in _NUMBER_FIELDS:
            fit = _is_number(value)
        elif field == "productQuantity":
            fit = whole & (number >= -WHOLE_NUMBER_LIMIT) & (number < WHOLE_NUMBER_LIMIT)
        elif field == "transactionDate":
            real = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
            fit = whole | (is_text & text.rlike(ISO_DATE) & real)
        else:
            fit = is_text
        return value.isNull() | F.is_variant_null(value) | F.coalesce(fit, F.lit(False))

    misfits = F.array_compact(F.array(*(F.when(~fits(field), F.lit(field)) for field in sorted(WIRE_NAMES))))
    return F.when(F.schema_of_variant(document).startswith("OBJECT"), misfits)
