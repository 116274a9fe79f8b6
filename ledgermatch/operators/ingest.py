"""Decide the fate of every new drop file and shape accepted documents for storage.

The decision follows the order in which a file can fail: unreadable, no data,
file name, format (header and gate), then storage (stored-schema constraints,
unknown PO, id already stored or taken by another copy). Purchase orders are
decided first so that an invoice may refer to a PO that arrives in the same
batch, whatever the order or names of the files.

Everything is set-based: one aggregation judges all files (``validation``), and
the storage checks are joins of one-row-per-file tables against stored ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import schemas as S
from ledgermatch.functions import cells as C
from ledgermatch.functions.keys import content_key
from ledgermatch.operators.validation import JUDGED_DOCUMENTS_SQL, judge_files, with_gates
from ledgermatch.session import materialize

OUTCOME_COLUMNS = ["source_file", "kind", "outcome"]


LEDGER_KEYS = ["source_file", "modification_time", "file_length"]


def not_in_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose (path, modification time, length) no earlier run has ingested.

    The ledger grows with all history while a drop is small, so the ledger is
    first cut down to this drop's paths with a semi join whose small side (the
    drop) Spark can broadcast after measuring it; the anti join then runs on two
    small tables instead of shuffling the whole ledger. ``files`` may hold every
    row of every sheet, so the small side is made of each file once.
    """
    done = ledger.select(
        F.col("path").alias("source_file"),
        "modification_time",
        F.col("length").alias("file_length"),
    )
    relevant = done.join(files.select(*LEDGER_KEYS).distinct(), LEDGER_KEYS, "left_semi")
    return files.join(relevant, LEDGER_KEYS, "left_anti")


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """New or replaced drop files; ``replaced`` when the ledger has the path with another version."""
    fresh = not_in_ledger(files, ledger)
    seen = ledger.select(F.col("path").alias("source_file")).distinct().withColumn("replaced", F.lit(True))
    return fresh.join(seen, "source_file", "left").select(
        "source_file", "modification_time", F.coalesce("replaced", F.lit(False)).alias("replaced")
    )


def _format_stage(files: DataFrame) -> Column:
    return (
        F.when(F.col("unreadable"), F.lit(S.OUTCOME_UNREADABLE))
        .when(F.col("data_rows") == 0, F.lit(S.OUTCOME_NO_DATA))
        .when(~C.name_ok(F.col("file_name")), F.lit(S.OUTCOME_BAD_NAME))
        .when(F.col("kind").isNull() | ~F.col("passes"), F.lit(S.OUTCOME_UNSUPPORTED))
    )


def decide_batch(
    files: DataFrame,
    stored_po_ids: DataFrame,
    stored_invoice_ids: DataFrame,
    arrival_order: bool = False,
    arithmetic: str = "exact",
) -> DataFrame:
    """One verdict row per file: kind, outcome, reasons and the flags behind them.

    ``files`` is the output of ``judge_files`` for the files to decide;
    ``stored_po_ids`` and ``stored_invoice_ids`` have a single column ``id``.
    The plan is one chain of left joins of the file table against small
    per-id tables: stored ids, PO winners (the POs this batch ingests, which
    make their invoices known) and invoice winners. Winners are the lowest
    source_file per id, computed by aggregation so that a much-copied id is
    combined map-side. With ``arrival_order`` the first copy that can be stored wins
    instead, by modification time and then path, as for files that arrive over
    time: an invoice that waits for its PO can be stored once that PO arrives.
    """
    arrival = F.struct("modification_time", "source_file")
    storable_at = F.struct(F.greatest(arrival, "_known_at").alias("at"), "modification_time", "source_file")
    first_po = F.min(arrival)["source_file"] if arrival_order else F.min("source_file")
    first_invoice = F.min(storable_at)["source_file"] if arrival_order else F.min("source_file")
    # Only ids this batch mentions matter; cut the stored id sets down to them
    # first (a semi join against the batch, broadcast when it is small).
    mentioned = (
        files.select(F.col("document_id").alias("id"))
        .unionByName(files.select(F.col("po_ref").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    stored_po_ids = stored_po_ids.join(mentioned, "id", "left_semi")
    stored_invoice_ids = stored_invoice_ids.join(mentioned, "id", "left_semi")
    stage = _format_stage(files)
    gated = (
        with_gates(files, arithmetic)
        .withColumn("_stage", stage)
        .withColumn("constraint", F.coalesce(F.size("constraints") > 0, F.lit(False)))
    )
    stored = (
        stored_po_ids.select(F.lit(S.KIND_PO).alias("kind"), F.col("id").alias("document_id"))
        .unionByName(stored_invoice_ids.select(F.lit(S.KIND_INVOICE).alias("kind"), F.col("id").alias("document_id")))
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    g = gated.join(stored, ["kind", "document_id"], "left")
    storable = F.col("_stage").isNull() & ~F.col("constraint")
    po_winners = (
        g.where(storable & (F.col("kind") == S.KIND_PO) & F.col("_stored").isNull())
        .groupBy("kind", "document_id")
        .agg(first_po.alias("_winner"), F.min(arrival).alias("_known_at"))
    )
    known = (
        stored_po_ids.select(F.col("id").alias("_ref"))
        .unionByName(po_winners.select(F.col("document_id").alias("_ref"), "_known_at"), allowMissingColumns=True)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    # A misnamed invoice is never stored, yet it is an orphan all the same if its PO is unknown.
    sound = (F.col("_stage").isNull() | (F.col("_stage") == S.OUTCOME_BAD_NAME)) & F.col("passes") & ~F.col("constraint")
    g = g.withColumn(
        "_ref", F.when(sound & (F.col("kind") == S.KIND_INVOICE), F.col("po_ref"))
    ).join(known, "_ref", "left")
    g = g.withColumn("orphan", F.coalesce(F.col("_ref").isNotNull() & F.col("_known").isNull(), F.lit(False)))
    g = g.withColumn("acceptable", storable & ~F.col("orphan"))
    invoice_winners = (
        g.where(F.col("acceptable") & (F.col("kind") == S.KIND_INVOICE) & F.col("_stored").isNull())
        .groupBy("kind", "document_id")
        .agg(first_invoice.alias("_winner"))
    )
    g = g.join(po_winners.drop("_known_at").unionByName(invoice_winners), ["kind", "document_id"], "left")
    duplicate_reason = F.when(F.col("acceptable") & F.col("_stored").isNotNull(), F.lit("already stored")).when(
        F.col("acceptable") & (F.col("source_file") != F.col("_winner")), F.lit("repeated in batch")
    )
    g = g.withColumn("duplicate_reason", duplicate_reason)
    failed = F.when(F.col("kind") == S.KIND_PO, F.lit(S.OUTCOME_FAILED_PO)).otherwise(F.lit(S.OUTCOME_FAILED_INVOICE))
    ingested = F.when(F.col("kind") == S.KIND_PO, F.lit(S.OUTCOME_INGESTED_PO)).otherwise(
        F.lit(S.OUTCOME_INGESTED_INVOICE)
    )
    storage_reasons = F.array_compact(
        F.array(
            F.when(F.col("constraint"), F.lit("constraint")),
            F.when(F.col("orphan"), F.lit("orphan")),
            F.when(F.col("duplicate_reason").isNotNull(), F.lit("duplicate")),
        )
    )
    outcome = F.coalesce(F.col("_stage"), F.when(F.size(storage_reasons) > 0, failed).otherwise(ingested))
    reasons = (
        F.when(F.col("_stage") == S.OUTCOME_UNREADABLE, F.array(F.lit("unreadable")))
        .when(F.col("_stage") == S.OUTCOME_NO_DATA, F.array(F.lit("no_data")))
        .when(F.col("_stage") == S.OUTCOME_BAD_NAME, F.array(F.lit("file_name")))
        .when(F.col("_stage") == S.OUTCOME_UNSUPPORTED, F.coalesce(F.col("failed"), F.array(F.lit("header"))))
        .otherwise(storage_reasons)
    )
    return (
        g.withColumn("outcome", outcome)
        .withColumn("reasons", reasons)
        .drop("_stage", "_stored", "_ref", "_known", "_known_at", "_winner")
    )


def judge_drop(
    sheet_rows: DataFrame,
    ledger: DataFrame,
    purchase_orders: DataFrame,
    invoices: DataFrame,
    arrival_order: bool = False,
    arithmetic: str = "exact",
) -> DataFrame:
    """Verdicts for every drop file that no earlier run has ingested; only those files are judged."""
    files = judged_files(sheet_rows, ledger)
    return verdicts_of(files, purchase_orders, invoices, arrival_order, arithmetic)


def judged_files(sheet_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """One materialised row per file that is not in the ledger.

    The storage decisions read it several times (POs before invoices, winners per
    id), while the aggregation over all sheet rows should run once.
    """
    return materialize(judge_files(not_in_ledger(sheet_rows, ledger)), "judged-files")


def verdicts_of(
    files: DataFrame,
    purchase_orders: DataFrame,
    invoices: DataFrame,
    arrival_order: bool = False,
    arithmetic: str = "exact",
) -> DataFrame:
    """Decisions on judged files, materialised, since every load, report and audit of a batch reads them."""
    verdicts = decide_batch(
        files,
        purchase_orders.select(F.col("po_number").alias("id")),
        invoices.select(F.col("invoice_number").alias("id")),
        arrival_order,
        arithmetic,
    )
    return materialize(verdicts, "verdicts")


def is_ingested(outcome: Column) -> Column:
    return outcome.isin(S.OUTCOME_INGESTED_PO, S.OUTCOME_INGESTED_INVOICE)


def outcomes(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(*OUTCOME_COLUMNS)


def rejection_reasons(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~is_ingested(F.col("outcome"))).select("source_file", "outcome", "reasons")


def orphan_invoices(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("orphan")).select(
        "source_file", F.col("document_id").alias("invoice_number"), F.col("po_ref").alias("po_number")
    )


def duplicate_documents(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("duplicate_reason").isNotNull()).select(
        "source_file", "kind", "document_id", F.col("duplicate_reason").alias("reason")
    )


def affected_pos(verdicts: DataFrame) -> DataFrame:
    """POs whose report must be rebuilt: each ingested PO and each ingested invoice's PO, once."""
    ingested = verdicts.where(is_ingested(F.col("outcome")))
    return ingested.groupBy(F.col("po_ref").alias("po_number")).agg(
        F.bool_or(F.col("kind") == S.KIND_PO).alias("new_po")
    )


def _ingested_rows(sheet_rows: DataFrame, verdicts: DataFrame, outcome: str) -> DataFrame:
    files = verdicts.where(F.col("outcome") == outcome).select("source_file")
    return sheet_rows.where(F.col("row_idx").isNotNull()).join(files, "source_file", "left_semi")


def _money(i: int) -> Column:
    # try_cast: Catalyst may evaluate these before the filter on accepted files,
    # where rejected rows can hold out-of-range amounts; accepted values always fit.
    return C.as_number(C.cell(i)).try_cast(S.MONEY)


def _int(i: int) -> Column:
    return C.as_number(C.cell(i)).try_cast("int")


def load_purchase_orders(sheet_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Typed lines of every ingested PO document (values passed the gate, so narrowing is exact)."""
    return _ingested_rows(sheet_rows, verdicts, S.OUTCOME_INGESTED_PO).select(
        C.cell(1).alias("po_number"),
        _int(2).alias("po_line"),
        C.cell(3).alias("item_code"),
        C.cell(4).alias("description"),
        _int(5).alias("quantity"),
        _money(6).alias("unit_price"),
        _money(7).alias("total_price"),
    )


def load_invoices(sheet_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Typed lines of every ingested invoice document, each with its PO number."""
    return _ingested_rows(sheet_rows, verdicts, S.OUTCOME_INGESTED_INVOICE).select(
        C.cell(1).alias("invoice_number"),
        C.cell(2).alias("po_number"),
        C.cell(3).alias("item_code"),
        C.cell(4).alias("description"),
        _int(5).alias("quantity"),
        _money(6).alias("unit_price"),
        _money(7).alias("total_price"),
    )


def stable_line_ids(po_lines: DataFrame, invoice_lines: DataFrame, run_ts) -> DataFrame:
    """A content key per new line, the same whenever the same document is loaded again."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    po = po_lines.select(F.lit(S.KIND_PO).alias("kind"), F.col("po_number").alias("document_id"), "item_code")
    inv = invoice_lines.select(
        F.lit(S.KIND_INVOICE).alias("kind"), F.col("invoice_number").alias("document_id"), "item_code"
    )
    return po.unionByName(inv).select(
        "kind",
        "document_id",
        "item_code",
        content_key("kind", "document_id", "item_code").alias("line_key"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def resent_files(sheet_rows: DataFrame) -> DataFrame:
    """Files whose header and cells repeat an earlier file's sheet exactly.

    Each file's content is fingerprinted by an order-independent sum of per-row
    hashes (row index included, so order still counts) plus its row count; files
    with equal fingerprints are then compared row by row, so a hash collision
    can never pair two different sheets.
    """
    data = sheet_rows.where(F.col("row_idx").isNotNull())

    def with_blanks(cells: Column | str) -> Column:  # hashes of arrays skip nulls, and with them their places
        return F.transform(cells, lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("")))

    row_hash = F.xxhash64("row_idx", with_blanks("cells"))
    header = sheet_rows.groupBy("source_file").agg(
        F.max("header").alias("header"),
        F.min("modification_time").alias("modification_time"),
    )
    prints = (
        data.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(row_hash.cast("decimal(38,0)")).alias("h1"),
            F.sum(F.xxhash64(F.lit(7), "row_idx", with_blanks("cells")).cast("decimal(38,0)")).alias("h2"),
        )
        .join(header, "source_file")
        .withColumn("fingerprint", F.xxhash64(with_blanks("header"), "rows", "h1", "h2"))
    )
    # The original of each fingerprint group: earliest time, then lowest path.
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct("modification_time", "source_file")).alias("_first")
    )
    pairs = (
        prints.join(first, "fingerprint")
        .where(F.col("source_file") != F.col("_first.source_file"))
        .select("source_file", F.col("_first.source_file").alias("original_file"), "header", "rows")
    )
    # Verify candidates exactly: every row of the copy equals the original's row.
    orig_header = prints.select(F.col("source_file").alias("original_file"), F.col("header").alias("_oh"))
    pairs = pairs.join(orig_header, "original_file").where(F.col("header").eqNullSafe(F.col("_oh")))
    copy_rows = data.select("source_file", "row_idx", F.col("cells").alias("_c"))
    orig_rows = data.select(F.col("source_file").alias("original_file"), "row_idx", F.col("cells").alias("_o"))
    matched = (
        pairs.select("source_file", "original_file", "rows")
        .join(copy_rows, "source_file")
        .join(orig_rows, ["original_file", "row_idx"])
        .where(F.col("_c").eqNullSafe(F.col("_o")))
        .groupBy("source_file", "original_file", "rows")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return matched.where(F.col("_same") == F.col("rows")).select("source_file", "original_file")


# DuckDB statements for the batch decision, written from the rules rather than from the plan above.

INGEST_DECISIONS_SQL = JUDGED_DOCUMENTS_SQL + """
, nf AS (
  SELECT k.* FROM k WHERE NOT EXISTS (
    SELECT 1 FROM ingest_ledger l WHERE l.path = k.source_file AND l.modification_time = k.modification_time
      AND l.length = k.file_length)
), docinfo AS (SELECT source_file, min(c1) AS doc_id, min(c2) AS c2 FROM r GROUP BY source_file),
st AS (
  SELECT nf.source_file, nf.kind,
         CASE WHEN nf.read_error IS NOT NULL THEN 'Unreadable'
              WHEN nf.n = 0 THEN 'No data'
              WHEN NOT (starts_with(nf.file_name, 'PurchaseOrder') OR starts_with(nf.file_name, 'Invoice'))
                THEN 'Invalid File Name'
              WHEN nf.kind IS NULL OR len(g.failed) > 0 THEN 'Unsupported Format' END AS stage,
         coalesce(g.blank_item_code OR g.blank_description OR g.amount_range OR g.quantity_range, false) AS bad,
         g.failed, di.doc_id,
         CASE WHEN nf.kind = 'purchase_order' THEN di.doc_id ELSE di.c2 END AS po_ref
  FROM nf LEFT JOIN g USING (source_file) LEFT JOIN docinfo di USING (source_file)
), po_win AS (
  SELECT doc_id, min(source_file) AS w FROM st
  WHERE stage IS NULL AND NOT bad AND kind = 'purchase_order'
    AND doc_id NOT IN (SELECT po_number FROM purchase_orders)
  GROUP BY doc_id
), known AS (SELECT po_number FROM purchase_orders UNION SELECT doc_id FROM po_win),
inv_ok AS (
  SELECT * FROM st WHERE stage IS NULL AND NOT bad AND kind = 'invoice'
    AND po_ref IN (SELECT po_number FROM known)
), inv_win AS (
  SELECT doc_id, min(source_file) AS w FROM inv_ok
  WHERE doc_id NOT IN (SELECT invoice_number FROM invoices) GROUP BY doc_id
), o AS (
  SELECT st.*,
         (stage IS NULL OR stage = 'Invalid File Name' AND len(failed) = 0) AND NOT bad AND kind = 'invoice'
           AND po_ref NOT IN (SELECT po_number FROM known) AS orphan,
         CASE WHEN stage IS NOT NULL THEN stage
              WHEN kind = 'purchase_order' THEN
                CASE WHEN source_file IN (SELECT w FROM po_win) THEN 'Ingested Purchase Order'
                     ELSE 'Failed to Ingest Purchase Order' END
              ELSE CASE WHEN source_file IN (SELECT w FROM inv_win) THEN 'Ingested Invoice'
                        ELSE 'Failed to Ingest Invoice' END END AS outcome
  FROM st
), dup AS (
  SELECT source_file, kind, doc_id,
         CASE WHEN (kind = 'purchase_order' AND doc_id IN (SELECT po_number FROM purchase_orders))
                OR (kind = 'invoice' AND doc_id IN (SELECT invoice_number FROM invoices)) THEN 'already stored'
              ELSE 'repeated in batch' END AS reason
  FROM o
  WHERE stage IS NULL AND NOT bad AND NOT orphan AND outcome LIKE 'Failed%'
)
"""

INGEST_DROP_BATCH_SQL = INGEST_DECISIONS_SQL + "SELECT source_file, kind, outcome FROM o"

REJECTION_REASONS_SQL = INGEST_DECISIONS_SQL + """
SELECT source_file, outcome,
       CASE outcome WHEN 'Unreadable' THEN ['unreadable'] WHEN 'No data' THEN ['no_data']
                    WHEN 'Invalid File Name' THEN ['file_name']
                    WHEN 'Unsupported Format' THEN coalesce(failed, ['header'])
                    ELSE list_filter([CASE WHEN bad THEN 'constraint' END, CASE WHEN orphan THEN 'orphan' END,
                                      CASE WHEN source_file IN (SELECT source_file FROM dup) THEN 'duplicate' END],
                                     lambda x: x IS NOT NULL) END AS reasons
FROM o WHERE outcome NOT LIKE 'Ingested%'
"""

ORPHAN_INVOICES_SQL = INGEST_DECISIONS_SQL + """
SELECT source_file, doc_id AS invoice_number, po_ref AS po_number FROM o WHERE orphan
"""

DUPLICATE_DOCUMENTS_SQL = INGEST_DECISIONS_SQL + """
SELECT source_file, kind, doc_id AS document_id, reason FROM dup
"""

AFFECTED_POS_SQL = INGEST_DECISIONS_SQL + """
SELECT po_ref AS po_number, bool_or(kind = 'purchase_order') AS new_po
FROM o WHERE outcome LIKE 'Ingested%' GROUP BY po_ref
"""

LOAD_PURCHASE_ORDERS_SQL = INGEST_DECISIONS_SQL + """
SELECT r.c1 AS po_number, CAST(r.line AS INTEGER) AS po_line, r.c3 AS item_code, r.c4 AS description,
       CAST(r.q AS INTEGER) AS quantity, CAST(r.p AS DECIMAL(10,2)) AS unit_price,
       CAST(r.t AS DECIMAL(10,2)) AS total_price
FROM r JOIN o USING (source_file) WHERE o.outcome = 'Ingested Purchase Order'
"""

LOAD_INVOICES_SQL = INGEST_DECISIONS_SQL + """
SELECT r.c1 AS invoice_number, r.c2 AS po_number, r.c3 AS item_code, r.c4 AS description,
       CAST(r.q AS INTEGER) AS quantity, CAST(r.p AS DECIMAL(10,2)) AS unit_price,
       CAST(r.t AS DECIMAL(10,2)) AS total_price
FROM r JOIN o USING (source_file) WHERE o.outcome = 'Ingested Invoice'
"""

UNPROCESSED_FILES_SQL = """
SELECT DISTINCT s.source_file, s.modification_time,
       EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.path = s.source_file) AS replaced
FROM sheet_rows s
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.path = s.source_file
                  AND l.modification_time = s.modification_time AND l.length = s.file_length)
"""

RESENT_FILES_SQL = """
WITH c AS (
  SELECT source_file, min(modification_time) AS t, max(header) AS header,
         list(cells ORDER BY row_idx) FILTER (WHERE row_idx IS NOT NULL) AS content,
         count(row_idx) AS n
  FROM sheet_rows GROUP BY source_file
), g AS (
  SELECT *, first(source_file ORDER BY t, source_file) OVER (PARTITION BY header, content) AS original_file
  FROM c WHERE n > 0
)
SELECT source_file, original_file FROM g WHERE source_file <> original_file
"""

_SCOPED_LINES_SQL = INGEST_DECISIONS_SQL + """
, aff AS (SELECT DISTINCT po_ref AS po_number FROM o WHERE outcome LIKE 'Ingested%'),
pl AS (
  SELECT po_number, item_code, quantity, total_price FROM po_line_items
  UNION ALL
  SELECT r.c1, r.c3, CAST(r.q AS INTEGER), CAST(r.t AS DECIMAL(10,2))
  FROM r JOIN o USING (source_file) WHERE o.outcome = 'Ingested Purchase Order'
), il AS (
  SELECT po_number, item_code, description, quantity, total_price FROM invoice_line_items
  UNION ALL
  SELECT r.c2, r.c3, r.c4, CAST(r.q AS INTEGER), CAST(r.t AS DECIMAL(10,2))
  FROM r JOIN o USING (source_file) WHERE o.outcome = 'Ingested Invoice'
), t AS (
  SELECT po_number, item_code, description, sum(quantity) AS q, sum(total_price) AS amt
  FROM il WHERE po_number IN (SELECT po_number FROM aff) GROUP BY 1, 2, 3
), rec AS (
  SELECT p.po_number, p.item_code, p.quantity AS ordered_qty, CAST(t.q AS BIGINT) AS invoiced_qty,
         CAST(t.q - p.quantity AS BIGINT) AS qty_variance, p.total_price AS ordered_price,
         CAST(t.amt AS DECIMAL(20,2)) AS invoiced_price,
         CAST(t.amt - p.total_price AS DECIMAL(21,2)) AS price_variance,
         CASE WHEN t.q IS NULL THEN 'Item not in PO' WHEN t.q < p.quantity THEN 'Under-Invoiced'
              WHEN t.q > p.quantity THEN 'Over-Invoiced' ELSE 'Fully Matched' END AS status
  FROM pl p LEFT JOIN t ON t.po_number = p.po_number AND t.item_code = p.item_code
  WHERE p.po_number IN (SELECT po_number FROM aff)
)
"""

SCOPED_RECONCILIATION_SQL = _SCOPED_LINES_SQL + "SELECT * FROM rec"

INCREMENTAL_SUMMARY_SQL = _SCOPED_LINES_SQL + """
SELECT po_number, CAST(sum(ordered_price) AS DECIMAL(20,2)) AS ordered_total,
       CAST(coalesce(sum(invoiced_price), 0) AS DECIMAL(20,2)) AS invoiced_total,
       CAST(coalesce(sum(invoiced_price), 0) - sum(ordered_price) AS DECIMAL(21,2)) AS total_variance,
       count(*) FILTER (WHERE invoiced_qty IS NULL OR invoiced_qty <> ordered_qty) AS mismatch_count
FROM rec GROUP BY po_number
"""

REPORT_LINEAGE_SQL = INGEST_DECISIONS_SQL + """
SELECT DISTINCT a.po_number, x.invoice_number
FROM (SELECT DISTINCT po_ref AS po_number FROM o WHERE outcome LIKE 'Ingested%') a
JOIN (SELECT po_number, invoice_number FROM invoices
      UNION SELECT po_ref, doc_id FROM o WHERE outcome = 'Ingested Invoice') x ON x.po_number = a.po_number
"""

STORED_DOCUMENTS_AFTER_RUN_SQL = INGEST_DECISIONS_SQL + """
SELECT 'purchase_order' AS kind, po_number AS document_id, po_number FROM purchase_orders
UNION ALL SELECT 'purchase_order', doc_id, doc_id FROM o WHERE outcome = 'Ingested Purchase Order'
UNION ALL SELECT 'invoice', invoice_number, po_number FROM invoices
UNION ALL SELECT 'invoice', doc_id, po_ref FROM o WHERE outcome = 'Ingested Invoice'
"""

REPORT_RUN_ALL_SQL = """
SELECT o.po_number, count(i.invoice_number) AS linked_invoices
FROM purchase_orders o LEFT JOIN invoices i ON i.po_number = o.po_number GROUP BY o.po_number
"""
