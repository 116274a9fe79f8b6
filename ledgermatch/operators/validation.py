"""Judge staged sheets: one verdict row per drop file, computed in a single pass.

``judge_files`` aggregates all rows of a file into every rule the gates need.
The cell positions of the two document kinds coincide except for column 2 (PO
line or PO number), so each rule is computed for both readings and the kind,
decided by the header, picks the one that applies. No row ever needs its file's
kind first, so there is no join back to the rows.

The aggregation is two-level: by (file, item code) and then by file. The first
level also yields the repeated-item rule, and both levels combine partial
results map-side, so one very large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.functions import cells as C

RULES_PO = ["constant_id", "line_sequence", "unique_items", "whole_quantity", "two_decimals", "arithmetic"]
RULES_INVOICE = ["constant_id", "constant_po", "unique_items", "whole_quantity", "two_decimals", "arithmetic"]
CONSTRAINT_RULES = ["blank_item_code", "blank_description", "amount_range", "quantity_range"]


def _all(pred: Column) -> Column:
    """True when the predicate holds on every data row; a null cell fails."""
    return F.when(F.col("row_idx").isNotNull(), F.coalesce(pred, F.lit(False)))


def _any(pred: Column) -> Column:
    return F.when(F.col("row_idx").isNotNull(), F.coalesce(pred, F.lit(False)))


KIND_CODES = {S.KIND_PO: 1, S.KIND_INVOICE: 2}


def _kind_code(header: Column) -> Column:
    kind = C.header_kind(header)
    return F.when(kind == S.KIND_PO, F.lit(1)).when(kind == S.KIND_INVOICE, F.lit(2))


def _fingerprints(c: Column, name: str) -> list[Column]:
    """Two independently seeded 64-bit hashes of a data row's cell (null outside data rows)."""
    data = F.col("row_idx").isNotNull()
    return [
        F.when(data, F.xxhash64(F.lit(11), c)).alias(f"{name}_ha"),
        F.when(data, F.xxhash64(F.lit(29), c)).alias(f"{name}_hb"),
        F.when(data, c).alias(name),
    ]


def row_checks(sheet_rows: DataFrame) -> DataFrame:
    """Per-row facts that the file verdicts are built from, all fixed-width.

    Cells are parsed once in a first projection; the rules then read the parsed
    columns, so each regular expression and cast runs once per cell. Text cells
    that must be compared across rows (the document and PO numbers) are carried
    as two independently seeded 64-bit fingerprints, so both aggregation levels
    keep fixed-width buffers and run as hash aggregations.
    """
    parsed = sheet_rows.select(
        "source_file",
        "file_name",
        "modification_time",
        "file_length",
        "row_idx",
        _kind_code(F.col("header")).alias("kind_code"),
        F.col("header").isNotNull().alias("has_header"),
        F.col("read_error").isNotNull().alias("unreadable"),
        *_fingerprints(C.cell(1), "c1"),
        *_fingerprints(C.cell(2), "c2"),
        C.cell(3).alias("item_code"),
        C.cell(4).alias("c4"),
        C.as_number(C.cell(2)).alias("line"),
        C.as_number(C.cell(5)).alias("q"),
        C.as_number(C.cell(6)).alias("p"),
        C.as_number(C.cell(7)).alias("t"),
        *[C.trimmed(C.cell(i)).alias(f"text{i}") for i in (5, 6, 7)],
    )
    q, p, t = F.col("q"), F.col("p"), F.col("t")
    limit = F.lit(float(S.MONEY_LIMIT))
    return parsed.select(
        "source_file",
        "file_name",
        "modification_time",
        "file_length",
        "row_idx",
        "kind_code",
        "has_header",
        "unreadable",
        "c1_ha",
        "c1_hb",
        F.col("c1").isNotNull().alias("c1_present"),
        "c2_ha",
        "c2_hb",
        F.col("c2").isNotNull().alias("c2_present"),
        "item_code",
        _all(F.col("line") == F.col("row_idx")).alias("seq_ok"),
        _all(q.isNotNull() & C.is_whole(q)).alias("qty_ok"),
        _all(C.has_two_decimals(p) & C.has_two_decimals(t)).alias("amt_ok"),
        _all(C.exact_line_ok(q, p, t, [F.col(f"text{i}") for i in (5, 6, 7)])).alias("arith_ok"),
        _all(C.float_line_ok(q, p, t)).alias("float_ok"),
        _any(F.col("item_code").isNull()).alias("blank_item"),
        _any(F.col("c4").isNull()).alias("blank_desc"),
        _any((F.abs(p) > limit) | (F.abs(t) > limit)).alias("amount_range"),
        _any((q < F.lit(S.INT_MIN)) | (q > F.lit(S.INT_MAX))).alias("quantity_range"),
    )


_RULES_ALL = ["seq_ok", "qty_ok", "amt_ok", "arith_ok", "float_ok"]
_RULES_ANY = ["blank_item", "blank_desc", "amount_range", "quantity_range"]
_HASHES = ["c1_ha", "c1_hb", "c2_ha", "c2_hb"]


def judge_files(sheet_rows: DataFrame) -> DataFrame:
    """One row per source_file with its attributes, kind and every rule verdict.

    Rule columns are null for files without a data row or with an unknown header.
    ``document_id`` and ``po_ref`` come from the file's first data row.
    """
    rows = row_checks(sheet_rows)
    per_item = rows.groupBy("source_file", "file_name", "item_code").agg(
        F.min("modification_time").alias("modification_time"),
        F.min("file_length").alias("file_length"),
        F.max("kind_code").alias("kind_code"),
        F.bool_or("has_header").alias("has_header"),
        F.bool_or("unreadable").alias("unreadable"),
        F.count("row_idx").alias("n"),
        F.count_if("c1_present").alias("n_c1"),
        F.count_if("c2_present").alias("n_c2"),
        *[F.min(h).alias(f"min_{h}") for h in _HASHES],
        *[F.max(h).alias(f"max_{h}") for h in _HASHES],
        *[F.bool_and(c).alias(c) for c in _RULES_ALL],
        *[F.bool_or(c).alias(c) for c in _RULES_ANY],
    )
    files = per_item.groupBy("source_file", "file_name").agg(
        F.min("modification_time").alias("modification_time"),
        F.min("file_length").alias("file_length"),
        F.max("kind_code").alias("kind_code"),
        F.bool_or("has_header").alias("has_header"),
        F.bool_or("unreadable").alias("unreadable"),
        F.sum("n").alias("data_rows"),
        F.sum("n_c1").alias("n_c1"),
        F.sum("n_c2").alias("n_c2"),
        F.max("n").alias("max_item_rows"),
        *[F.min(f"min_{h}").alias(f"min_{h}") for h in _HASHES],
        *[F.max(f"max_{h}").alias(f"max_{h}") for h in _HASHES],
        *[F.bool_and(c).alias(c) for c in _RULES_ALL],
        *[F.bool_or(c).alias(c) for c in _RULES_ANY],
    )
    first_rows = sheet_rows.where(F.col("row_idx") == 1).select(
        "source_file", C.cell(1).alias("_first_c1"), C.cell(2).alias("_first_c2")
    )
    files = files.join(first_rows, "source_file", "left")
    kind = F.when(F.col("kind_code") == 1, F.lit(S.KIND_PO)).when(F.col("kind_code") == 2, F.lit(S.KIND_INVOICE))
    is_doc = kind.isNotNull() & (F.col("data_rows") > 0)

    def constant(c: str) -> Column:
        return (
            (F.col(f"n_{c}") == F.col("data_rows"))
            & (F.col(f"min_{c}_ha") == F.col(f"max_{c}_ha"))
            & (F.col(f"min_{c}_hb") == F.col(f"max_{c}_hb"))
        )

    def rule(c: Column) -> Column:
        return F.when(is_doc, F.coalesce(c, F.lit(False)))

    return files.select(
        "source_file",
        "file_name",
        "modification_time",
        "file_length",
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("unreadable", F.lit(False)).alias("unreadable"),
        F.col("data_rows").cast("bigint").alias("data_rows"),
        kind.alias("kind"),
        F.when(is_doc, F.col("_first_c1")).alias("document_id"),
        F.when(is_doc, F.when(kind == S.KIND_PO, F.col("_first_c1")).otherwise(F.col("_first_c2"))).alias("po_ref"),
        rule(constant("c1")).alias("id_constant"),
        rule(F.when(kind == S.KIND_PO, constant("c1")).otherwise(constant("c2"))).alias("po_constant"),
        rule(F.col("seq_ok")).alias("sequence_ok"),
        rule(F.col("max_item_rows") <= 1).alias("items_unique"),
        rule(F.col("qty_ok")).alias("quantity_whole"),
        rule(F.col("amt_ok")).alias("amounts_ok"),
        rule(F.col("arith_ok")).alias("arithmetic_ok"),
        rule(F.col("float_ok")).alias("float_ok"),
        rule(F.col("blank_item")).alias("blank_item_code"),
        rule(F.col("blank_desc")).alias("blank_description"),
        rule(F.col("amount_range")).alias("amount_range"),
        rule(F.col("quantity_range")).alias("quantity_range"),
    )


def _failed(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(~c, F.lit(name)) for name, c in pairs]))


def with_gates(files: DataFrame, arithmetic: str = "exact") -> DataFrame:
    """Add ``failed`` (rule names in order) and ``passes`` for PO and invoice documents.

    ``arithmetic="float"`` judges the total rule in binary floating point, as a
    spreadsheet-style check does (so 3 x 1.10 = 3.30 fails); the default is exact.
    """
    arith = F.col("float_ok") if arithmetic == "float" else F.col("arithmetic_ok")
    po_failed = _failed(
        [
            ("constant_id", F.col("id_constant")),
            ("line_sequence", F.col("sequence_ok")),
            ("unique_items", F.col("items_unique")),
            ("whole_quantity", F.col("quantity_whole")),
            ("two_decimals", F.col("amounts_ok")),
            ("arithmetic", arith),
        ]
    )
    inv_failed = _failed(
        [
            ("constant_id", F.col("id_constant")),
            ("constant_po", F.col("po_constant")),
            ("unique_items", F.col("items_unique")),
            ("whole_quantity", F.col("quantity_whole")),
            ("two_decimals", F.col("amounts_ok")),
            ("arithmetic", arith),
        ]
    )
    is_doc = F.col("kind").isNotNull() & (F.col("data_rows") > 0)
    failed = F.when(is_doc, F.when(F.col("kind") == S.KIND_PO, po_failed).otherwise(inv_failed))
    constraint = F.array_compact(
        F.array(
            F.when(F.col("blank_item_code"), F.lit("blank_item_code")),
            F.when(F.col("blank_description"), F.lit("blank_description")),
            F.when(F.col("amount_range"), F.lit("amount_range")),
            F.when(F.col("quantity_range"), F.lit("quantity_range")),
        )
    )
    return files.withColumn("failed", failed).withColumn("passes", F.size("failed") == 0).withColumn(
        "constraints", F.when(F.col("passes"), constraint)
    )


# --- one function per published check ------------------------------------------------


def documents(files: DataFrame) -> DataFrame:
    return files.where(F.col("kind").isNotNull() & (F.col("data_rows") > 0))


def empty_documents(files: DataFrame) -> DataFrame:
    return files.where((F.col("data_rows") == 0) & ~F.col("unreadable")).select("source_file", "file_name")


def file_name_check(files: DataFrame) -> DataFrame:
    return files.select("source_file", "file_name", C.name_ok(F.col("file_name")).alias("name_ok"))


def header_kinds(files: DataFrame) -> DataFrame:
    return files.where(F.col("has_header")).select(
        "source_file", "kind", C.named_as(F.col("file_name")).alias("named_as")
    )


def constant_document_ids(files: DataFrame) -> DataFrame:
    return documents(files).select("source_file", "kind", "id_constant", "po_constant")


def po_line_sequence(files: DataFrame) -> DataFrame:
    return documents(files).where(F.col("kind") == S.KIND_PO).select("source_file", "sequence_ok")


def unique_item_codes(files: DataFrame) -> DataFrame:
    return documents(files).select("source_file", "kind", "items_unique")


def whole_quantities(files: DataFrame) -> DataFrame:
    return documents(files).select("source_file", "kind", "quantity_whole")


def two_decimal_amounts(files: DataFrame) -> DataFrame:
    return documents(files).select("source_file", "kind", "amounts_ok")


def line_arithmetic(files: DataFrame) -> DataFrame:
    return documents(files).select("source_file", "kind", "arithmetic_ok")


def po_gate(files: DataFrame) -> DataFrame:
    return with_gates(documents(files).where(F.col("kind") == S.KIND_PO)).select("source_file", "passes", "failed")


def invoice_gate(files: DataFrame) -> DataFrame:
    return with_gates(documents(files).where(F.col("kind") == S.KIND_INVOICE)).select(
        "source_file", "passes", "failed"
    )


def float_arithmetic_verdicts(files: DataFrame) -> DataFrame:
    return with_gates(documents(files)).where("passes").select("source_file", "kind", "float_ok")


def constraint_violations(files: DataFrame) -> DataFrame:
    gated = with_gates(documents(files)).where("passes")
    return gated.select("source_file", F.explode("constraints").alias("rule"))


def typed_sheet_lines(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of PO and invoice documents as typed line columns (text kept verbatim).

    Nearly every row carries its sheet's header and is judged by it. Only rows without one are
    joined to the kind that their file's other rows give.
    """
    line = C.as_number(C.cell(2))
    is_po = F.col("kind") == S.KIND_PO
    data = sheet_rows.where(F.col("row_idx").isNotNull()).withColumn("kind", C.header_kind(F.col("header")))
    bare = data.where(F.col("header").isNull()).drop("kind")
    kinds = (
        sheet_rows.join(bare.select("source_file").distinct(), "source_file", "left_semi")
        .groupBy("source_file")
        .agg(C.header_kind(F.max("header")).alias("kind"))
    )
    return (
        data.unionByName(bare.join(kinds, "source_file"))
        .where(F.col("kind").isNotNull())
        .select(
            "source_file",
            "row_idx",
            "kind",
            C.cell(1).alias("document_id"),
            F.when(is_po, C.cell(1)).otherwise(C.cell(2)).alias("po_number"),
            F.when(is_po & C.is_whole(line), line.try_cast("int")).alias("po_line"),
            C.cell(3).alias("item_code"),
            C.cell(4).alias("description"),
            C.as_number(C.cell(5)).alias("quantity"),
            C.as_number(C.cell(6)).alias("unit_price"),
            C.as_number(C.cell(7)).alias("total_price"),
        )
    )


# DuckDB statements that state the same verdicts row by row, as an independent check.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


JUDGED_DOCUMENTS_SQL = f"""
WITH f AS (
  SELECT source_file, min(file_name) AS file_name, max(header) AS header, count(row_idx) AS n,
         max(read_error) AS read_error, min(modification_time) AS modification_time,
         min(file_length) AS file_length
  FROM sheet_rows GROUP BY source_file
), k AS (
  SELECT *, CASE WHEN header = ['PO Number', 'PO Line', 'Item Code', 'Description', 'Ordered Qty',
                                 'Unit Price', 'Total Amount'] THEN 'purchase_order'
                 WHEN header = ['Invoice Number', 'PO Number', 'Item Code', 'Description', 'Invoiced Qty',
                                 'Unit Price', 'Total Amount'] THEN 'invoice' END AS kind
  FROM f
), r AS (
  SELECT s.source_file, s.row_idx, s.cells[1] AS c1, s.cells[2] AS c2, s.cells[3] AS c3, s.cells[4] AS c4,
         {_num_sql('s.cells[2]')} AS line, {_num_sql('s.cells[5]')} AS q,
         {_num_sql('s.cells[6]')} AS p, {_num_sql('s.cells[7]')} AS t
  FROM sheet_rows s WHERE s.row_idx IS NOT NULL
), d AS (
  SELECT k.source_file, k.kind,
         count(r.c1) = k.n AND min(r.c1) = max(r.c1) AS id_same,
         count(r.c2) = k.n AND min(r.c2) = max(r.c2) AS c2_same,
         bool_and(coalesce(r.line = r.row_idx, false)) AS sequence_ok,
         NOT EXISTS (SELECT 1 FROM r r2 WHERE r2.source_file = k.source_file
                     GROUP BY r2.c3 HAVING count(*) > 1) AS items_unique,
         bool_and(coalesce(r.q = floor(r.q), false)) AS quantity_whole,
         bool_and(coalesce(round(r.p, 2) = r.p AND round(r.t, 2) = r.t, false)) AS amounts_ok,
         bool_and(coalesce(TRY_CAST(r.q AS DECIMAL(19,6)) * TRY_CAST(r.p AS DECIMAL(18,6))
                           = TRY_CAST(r.t AS DECIMAL(26,6)), false)) AS arithmetic_ok,
         bool_and(coalesce(r.q * r.p = r.t, false)) AS float_ok,
         bool_or(r.c3 IS NULL) AS blank_item_code,
         bool_or(r.c4 IS NULL) AS blank_description,
         bool_or(coalesce(abs(r.p) > 99999999.99 OR abs(r.t) > 99999999.99, false)) AS amount_range,
         bool_or(coalesce(r.q < -2147483648 OR r.q > 2147483647, false)) AS quantity_range
  FROM k JOIN r ON r.source_file = k.source_file
  WHERE k.kind IS NOT NULL AND k.n > 0
  GROUP BY k.source_file, k.kind, k.n
), g AS (
  SELECT *, id_same AS id_constant, CASE WHEN kind = 'purchase_order' THEN id_same ELSE c2_same END AS po_constant,
         list_filter(CASE WHEN kind = 'purchase_order' THEN
           [CASE WHEN NOT id_same THEN 'constant_id' END, CASE WHEN NOT sequence_ok THEN 'line_sequence' END,
            CASE WHEN NOT items_unique THEN 'unique_items' END, CASE WHEN NOT quantity_whole THEN 'whole_quantity' END,
            CASE WHEN NOT amounts_ok THEN 'two_decimals' END, CASE WHEN NOT arithmetic_ok THEN 'arithmetic' END]
         ELSE
           [CASE WHEN NOT id_same THEN 'constant_id' END, CASE WHEN NOT c2_same THEN 'constant_po' END,
            CASE WHEN NOT items_unique THEN 'unique_items' END, CASE WHEN NOT quantity_whole THEN 'whole_quantity' END,
            CASE WHEN NOT amounts_ok THEN 'two_decimals' END, CASE WHEN NOT arithmetic_ok THEN 'arithmetic' END]
         END, lambda x: x IS NOT NULL) AS failed
  FROM d
)
"""

CONSTANT_DOCUMENT_IDS_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, id_constant, po_constant FROM g"
PO_LINE_SEQUENCE_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, sequence_ok FROM g WHERE kind = 'purchase_order'"
UNIQUE_ITEM_CODES_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, items_unique FROM g"
WHOLE_QUANTITIES_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, quantity_whole FROM g"
TWO_DECIMAL_AMOUNTS_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, amounts_ok FROM g"
LINE_ARITHMETIC_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, arithmetic_ok FROM g"
PO_GATE_SQL = (
    JUDGED_DOCUMENTS_SQL + "SELECT source_file, len(failed) = 0 AS passes, failed FROM g WHERE kind = 'purchase_order'"
)
INVOICE_GATE_SQL = (
    JUDGED_DOCUMENTS_SQL + "SELECT source_file, len(failed) = 0 AS passes, failed FROM g WHERE kind = 'invoice'"
)
FLOAT_ARITHMETIC_VERDICTS_SQL = JUDGED_DOCUMENTS_SQL + "SELECT source_file, kind, float_ok FROM g WHERE len(failed) = 0"
CONSTRAINT_VIOLATIONS_SQL = JUDGED_DOCUMENTS_SQL + """
SELECT source_file, rule FROM (
  SELECT source_file, 'blank_item_code' AS rule FROM g WHERE len(failed) = 0 AND blank_item_code
  UNION ALL SELECT source_file, 'blank_description' FROM g WHERE len(failed) = 0 AND blank_description
  UNION ALL SELECT source_file, 'amount_range' FROM g WHERE len(failed) = 0 AND amount_range
  UNION ALL SELECT source_file, 'quantity_range' FROM g WHERE len(failed) = 0 AND quantity_range
)
"""

EMPTY_DOCUMENTS_SQL = """
SELECT source_file, min(file_name) AS file_name FROM sheet_rows
GROUP BY source_file HAVING count(row_idx) = 0 AND count(read_error) = 0
"""

FILE_NAME_CHECK_SQL = """
SELECT source_file, min(file_name) AS file_name,
       starts_with(min(file_name), 'PurchaseOrder') OR starts_with(min(file_name), 'Invoice') AS name_ok
FROM sheet_rows GROUP BY source_file
"""

HEADER_KIND_SQL = """
SELECT source_file,
       CASE WHEN max(header) = ['PO Number', 'PO Line', 'Item Code', 'Description', 'Ordered Qty', 'Unit Price',
                                'Total Amount'] THEN 'purchase_order'
            WHEN max(header) = ['Invoice Number', 'PO Number', 'Item Code', 'Description', 'Invoiced Qty',
                                'Unit Price', 'Total Amount'] THEN 'invoice' END AS kind,
       CASE WHEN starts_with(min(file_name), 'PurchaseOrder') THEN 'purchase_order'
            WHEN starts_with(min(file_name), 'Invoice') THEN 'invoice' END AS named_as
FROM sheet_rows GROUP BY source_file HAVING count(header) > 0
"""

TYPED_SHEET_LINES_SQL = JUDGED_DOCUMENTS_SQL + """
SELECT r.source_file, r.row_idx, k.kind, r.c1 AS document_id,
       CASE WHEN k.kind = 'purchase_order' THEN r.c1 ELSE r.c2 END AS po_number,
       CASE WHEN k.kind = 'purchase_order' AND r.line = floor(r.line) THEN TRY_CAST(r.line AS INTEGER) END AS po_line,
       r.c3 AS item_code, r.c4 AS description, r.q AS quantity, r.p AS unit_price, r.t AS total_price
FROM r JOIN k USING (source_file) WHERE k.kind IS NOT NULL
"""
