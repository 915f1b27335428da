"""Merge CRM corrections sent between snapshots. Each replaces a full lead record by ``crm_id``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from leadloom.errors import InvalidInputError
from leadloom.functions.labels import first_matching_label
from leadloom.functions.text import or_empty
from leadloom.operators.crm import (
    DUPLICATE,
    get_accepted_leads,
    correction_sort_key,
    get_latest_corrections,
    validate_and_flag_duplicates,
    to_dead_letters,
    validate,
    with_record_fields,
)
from leadloom.operators.grouping import salted_lookup_join
from leadloom.schemas import (
    CRM_COLUMNS,
    DEAD_LETTER_SCHEMA,
    LEAD_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    USER_ID_COLUMN,
    build_schema,
)
from leadloom.sinks.keyed import KeyedTable
from leadloom.sinks.outputs import Outputs, error_timestamp
from leadloom.sources.warehouse import DEFAULT_RUN_DATE, Warehouse
from leadloom.workspace import materialize, new_work_folder_path

_CORRECTED_LEAD_SCHEMA = build_schema(
    LEAD_SCHEMA, action=STRING, correction_id=LONG, changed_at=TIMESTAMP
)
_INVALID_CORRECTION_SCHEMA = build_schema(DEAD_LETTER_SCHEMA, correction_id=LONG)
_BASE = "base"


class CorrectedLeads:
    """The accepted leads from a base snapshot, with later corrections merged in."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/leads", _CORRECTED_LEAD_SCHEMA, ["crm_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _INVALID_CORRECTION_SCHEMA, ["correction_id"]
        )

    def store_base(self, crm_rows: DataFrame) -> bool:
        """Initialize the table from a base snapshot, and return whether the snapshot was new.

        Passing the current base snapshot is a no-op. Any other snapshot overwrites the whole
        table, so corrections that still apply must be merged again.
        """
        checksum = bit_xor(xxhash64("line_id", *map(or_empty, CRM_COLUMNS)))
        fingerprint = list(crm_rows.agg(count("*"), checksum).first())
        if self._table.notes().get(_BASE) == fingerprint:
            return False
        defaults = {"action": "kept", "correction_id": None, "changed_at": None}
        default_columns = {name: lit(value) for name, value in defaults.items()}
        self._table.reset(
            get_accepted_leads(crm_rows).withColumns(default_columns),
            {_BASE: fingerprint},
        )
        return True

    def merge(self, corrections: DataFrame) -> None:
        """Upsert valid corrections, and quarantine invalid ones with a rejection reason.

        A correction only overwrites older edits, so merging is idempotent and order-independent.
        """
        if _BASE not in self._table.notes():
            raise InvalidInputError("store the base leads before merging corrections")
        validated = validate(corrections, need_crm_id=True)
        rejected = to_dead_letters(
            validated, error_timestamp(), "correction_id"
        ).distinct()
        quarantined = self.quarantine.read(rejected.select("correction_id"))
        self.quarantine.upsert(
            rejected.join(quarantined, ["correction_id", "raw_record"], "left_anti")
        )

        latest_corrections = get_latest_corrections(validated)
        existing_leads = self._table.read(latest_corrections.select("crm_id")).select(
            "crm_id",
            (col("action") != "inserted").alias("in_base"),
            when(col("action") != "kept", correction_sort_key()).alias("applied"),
        )
        changes = (
            latest_corrections.join(existing_leads, "crm_id", "left")
            .filter(col("applied").isNull() | (correction_sort_key() > col("applied")))
            .withColumn("action", when(col("in_base"), "updated").otherwise("inserted"))
        )
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        """Return leads marked ``kept``, ``updated`` or ``inserted``, with any applied correction id."""
        return self._table.read().drop("changed_at")


def crm_corrections_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge CRM corrections into the accepted leads, keeping the latest edit per lead.

    An existing table in ``folder`` is rebuilt if the CRM snapshot has changed.
    """
    warehouse = Warehouse(spark, data_dir)
    leads = CorrectedLeads(
        spark, folder or new_work_folder_path(spark, "corrected-leads")
    )
    leads.store_base(warehouse.table("crm_leads"))
    leads.merge(warehouse.table("crm_corrections"))
    return leads.read()


def replay_dead_letters(
    dead_letters: DataFrame,
    loaded_leads: DataFrame,
    corrections: DataFrame,
    folder: str,
) -> DataFrame:
    """Replay dead letters against corrections, adding an ``outcome`` and any recovered ``lead``.

    Records rejected as duplicates are skipped. Recovered leads are written to ``folder/recovered``,
    once per ``crm_id``, and unresolved dead letters to ``folder/remaining``. Each replay needs a
    new folder.
    """
    corrected_leads = get_latest_corrections(validate(corrections, need_crm_id=True))
    corrected_leads = corrected_leads.select(
        "crm_id", struct(*LEAD_SCHEMA.names).alias("lead")
    )
    loaded_ids = (
        loaded_leads.select("crm_id").distinct().withColumn("is_loaded", lit(True))
    )
    lead_lookup = loaded_ids.join(corrected_leads, "crm_id", "full")
    # Dead letters may be exact duplicates, so add a unique id to salt the join with.
    candidates = with_record_fields(
        dead_letters.filter(col("reason") != DUPLICATE), "crm_id"
    )
    candidates = materialize(
        candidates.withColumn("letter_no", monotonically_increasing_id())
    )

    outcome = first_matching_label(
        {
            "no_crm_id": col("crm_id") == "",
            "already_loaded": col("is_loaded"),
            "recovered": col("lead").isNotNull(),
        },
        otherwise="open",
    )
    is_recovered = col("outcome") == "recovered"
    replayed = materialize(
        salted_lookup_join(candidates, lead_lookup, "crm_id", spread_by="letter_no")
        .withColumn("outcome", outcome)
        .withColumn("lead", when(is_recovered, col("lead")))
        .drop("is_loaded", "letter_no")
    )

    recovered = replayed.filter(is_recovered).select("lead.*").distinct()
    recovered.write.parquet(f"{folder}/recovered")
    remaining = replayed.filter(col("outcome").isin("no_crm_id", "open"))
    remaining.select(*DEAD_LETTER_SCHEMA.names).write.json(f"{folder}/remaining")
    return replayed


def dead_letter_replay(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay a run's stored dead letters against later corrections and return each outcome."""
    warehouse = Warehouse(spark, data_dir)
    folder = new_work_folder_path(spark, "replay")
    crm_rows = warehouse.table("crm_leads")
    dead_letter_table = Outputs(spark, folder).dead_letters(line_id=LONG)
    rejected = to_dead_letters(
        validate_and_flag_duplicates(crm_rows), error_timestamp(), "line_id"
    )
    dead_letter_table.replace(rejected.withColumn("date", lit(run_date)), [run_date])

    corrections = warehouse.table("crm_corrections")
    replayed = replay_dead_letters(
        dead_letter_table.read(), get_accepted_leads(crm_rows), corrections, folder
    )
    return replayed.select(
        "line_id",
        "crm_id",
        "reason",
        "outcome",
        f"lead.{USER_ID_COLUMN}",
        "lead.lead_score",
    )
