"""Build the import manifest, with one task per source table, from column metadata workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, lower

from estiva.operators.versions import get_first_per_key
from estiva.plans.migration.import_rules import (
    DEFAULT_RULES,
    ImportRules,
    build_select_lists,
)
from estiva.session import checkpoint
from estiva.sinks.store import publish
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.records import field
from estiva.sources.workbooks import (
    read_sheet_blocks,
    extract_sheet_records,
    unreadable,
)

METADATA_FOLDER = "Metadados"
METADATA_HEADERS = ("table_name", "column_name", "column_type")
MANIFEST_COLUMNS = [
    "file_id",
    "task_name",
    "uc_table",
    "target_table",
    "sistema",
    "select_list",
]


def publish_manifest(
    drive: Drive,
    location: Location,
    output_path: str,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Entry point: build and publish ``manifest`` from the first sheet of each workbook in a folder.

    Also writes three reports of excluded items: ``unreadable`` (workbooks that can't be read),
    ``left_out_columns`` (columns with an unmapped type) and ``shadowed_tables`` (tables whose task
    name duplicates an earlier table's).
    """
    blocks_df = checkpoint(read_sheet_blocks(drive.files(location), first_only=True))
    columns_df = extract_sheet_records(blocks_df).withColumns(
        {h: field(h) for h in METADATA_HEADERS}
    )
    tables_df = checkpoint(
        build_select_lists(columns_df, "row_no", ["file_id"], rules).drop("steps")
    )
    tasks_df = build_import_tasks(tables_df, ["file_id"], rules)
    table_key = ["file_id", "table_name"]
    unmapped_df = tables_df.select(
        *table_key, explode("unmapped_columns").alias("column_name")
    )
    duplicates_df = tables_df.join(tasks_df, table_key, "anti")
    return publish(
        output_path,
        "manifest",
        tasks_df.select(MANIFEST_COLUMNS),
        unreadable=unreadable(blocks_df),
        left_out_columns=unmapped_df,
        shadowed_tables=duplicates_df.select(
            *table_key, rules.task_name().alias("task_name")
        ),
    )


def build_import_tasks(
    tables_df: DataFrame,
    group_cols: Sequence[str] = (),
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Build import tasks from the output of ``build_select_lists``.

    Deduplicates by ``group_cols`` and task name, keeping the first listed table. Each task reads
    the raw table ``target_table`` and writes the lake table ``uc_table``.
    """
    tasks_df = tables_df.withColumn("task_name", rules.task_name())
    return get_first_per_key(
        tasks_df, [*group_cols, "task_name"], ["first_listed"]
    ).withColumns(
        {
            "uc_table": lower("task_name"),
            "target_table": lower("table_name"),
            "sistema": lit(rules.system),
        }
    )
