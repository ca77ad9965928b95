"""DuckDB SQL for the preprocessed model inputs."""

from ranktide.plans.prediction_sql import SPLIT_DATASET
from ranktide.prediction.features import NUMERIC_FEATURES


def _train_aggregate_sql(aggregate: str) -> str:
    return f"{aggregate} FILTER (split = 'train') OVER ()"


def _impute_median_sql(name: str) -> str:
    return f"coalesce({name}, {_train_aggregate_sql(f'median({name})')}, 0) AS {name}"


def _standardize_sql(name: str) -> str:
    mean = _train_aggregate_sql(f"avg({name})")
    stddev = _train_aggregate_sql(f"stddev_pop({name})")
    return f"({name} - {mean}) / coalesce(nullif({stddev}, 0), 1) AS {name}"


def _string_index_sql(name: str, index_col: str) -> str:
    return f"""SELECT {name}, CAST(row_number() OVER (ORDER BY {name}) - 1 AS INT) AS {index_col}
               FROM filled WHERE split = 'train' GROUP BY {name}"""


PREPROCESSED_FEATURES = f"""
WITH filled AS (
    SELECT id, region_code, fetch_date, split, category_name, {", ".join(map(_impute_median_sql, NUMERIC_FEATURES))}
    FROM ({SPLIT_DATASET}) WHERE split <> 'purged' QUALIFY {_train_aggregate_sql("count(*)")} > 0
)
SELECT id, region_code, fetch_date, split, {", ".join(map(_standardize_sql, NUMERIC_FEATURES))},
       category_slot, region_slot
FROM filled
LEFT JOIN ({_string_index_sql("category_name", "category_slot")}) USING (category_name)
LEFT JOIN ({_string_index_sql("region_code", "region_slot")}) USING (region_code)
"""
