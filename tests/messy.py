"""Generate dirty copies of the tables with nulls, non-finite numbers, edge-case text, duplicates and skewed keys."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: (primary key columns, other non-nullable columns).
TABLE_KEY_SPECS = {
    "tracking_frames": (
        ("game_id", "play_id", "player_id", "frame_id", "phase"),
        ("week_no",),
    ),
    "market_bars": (("symbol", "bar_time", "received_at"), ()),
    "order_reviews": (("review_id", "order_id"), ("review_answer_timestamp",)),
    "publication_pages": (("pdf_name", "page_no"), ()),
    "ecg_leads": (("record_id", "lead_name", "origin"), ()),
    "defect_masks": (("image_id", "class_id", "origin"), ()),
    "sheet_images": (("scan_id",), ("image_id",)),
    "lineitem": ((), ("l_orderkey",)),
    "loan_applications": (("loan_id",), ()),
    "house_records": (("house_id",), ()),
    "molecule_records": (("record_id",), ("family", "source_file")),
    "reaction_runs": (("run_id",), ()),
    "tablet_texts": (("text_id",), ()),
    "model_outputs": (("output_id",), ("task", "item_id", "target_name", "model_name")),
    "orders": (("o_orderkey",), ()),
    "customer": (("c_custkey",), ()),
    "part": (("p_partkey",), ()),
    "supplier": (("s_suppkey",), ()),
    "embeddings": (("vec_id",), ()),
    "nation": (("n_nationkey",), ("n_name", "n_regionkey")),
}
# Per table: the columns to skew by copying one row's values into a third of the rows.
SKEWED_COLUMNS = {
    "orders": ("o_custkey",),
    "lineitem": ("l_orderkey", "l_suppkey"),
    "market_bars": ("symbol",),
    "tracking_frames": ("game_id", "play_id", "week_no"),
    "order_reviews": ("review_comment_message", "review_creation_date"),
    "loan_applications": (
        "annual_income",
        "debt_to_income_ratio",
        "credit_score",
        "loan_amount",
        "interest_rate",
    ),
    "house_records": ("neighborhood",),
    "molecule_records": ("smiles",),
    "reaction_runs": ("solvent_a_name", "solvent_b_name"),
    "tablet_texts": ("catalog_label", "transliteration"),
}
# Synthetic strings that break naive quoting, trimming and character counting.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "  ",
    ' a,"b"\r\nc\\',
    "😀𝐀12 ruim 7",
    "s1e3",
    "5 0",
    "3 99999999999999999999 1 1",
)


def write_messy_tables(source_dir: str, target_dir: Path) -> None:
    for table_name, (key_cols, non_null_cols) in TABLE_KEY_SPECS.items():
        rng, source_table = random.Random(table_name), pq.read_table(
            f"{source_dir}/{table_name}.parquet"
        )
        rows = source_table.to_pylist()
        skewed_values = {
            column: rows[len(rows) // 2][column]
            for column in SKEWED_COLUMNS.get(table_name, ())
        }
        for row in rows[: len(rows) // 3]:
            row.update(skewed_values)
        for row in rows:
            row.update(
                {
                    column: _corrupt_value(value, rng)
                    for column, value in row.items()
                    if column not in key_cols + non_null_cols
                }
            )
        if key_cols:
            rows = list(
                {
                    tuple(row[column] for column in key_cols): row for row in rows
                }.values()
            )
        if len(key_cols) != 1:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_value(value: object, rng: random.Random) -> object:
    random_value = rng.random()
    if random_value < 0.02:
        return None
    if isinstance(value, dict):
        return {
            field: _corrupt_value(field_value, rng)
            for field, field_value in value.items()
        }
    if isinstance(value, list) and random_value < 0.12:
        return [
            _corrupt_value(element, rng)
            for element in value[: rng.choice([0, 1, 2, 7, len(value)])]
        ]
    if isinstance(value, float) and random_value < 0.04:
        return rng.choice([math.nan, math.inf, -math.inf, 0.0, -1.0])
    if isinstance(value, str) and random_value < 0.05:
        return rng.choice(EDGE_CASE_TEXTS)
    return value
