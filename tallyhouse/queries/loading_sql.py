"""DuckDB reference SQL for the ``loading`` queries."""

from tallyhouse.model import SOURCES, Source
from tallyhouse.queries import base_sql as base
from tallyhouse.queries.base_sql import ITEMS, ORDER_COUNT, ORDERS, union_all

_MART_GROUP_KEYS = {
    "sales_overview": ["year_month"],
    "product_performance": [
        "product_id",
        "product_name",
        "category_name",
        "unit",
        "price",
    ],
    "customer_geography": ["customer_name", "customer_city", "customer_country"],
    "employee_performance": ["employee_name"],
    "shipper_performance": ["shipper_name"],
}


def mart_rows(items: str, orders: str, product_mart_source: str = "lines") -> str:
    """Return SQL for the rows of all five marts, with exact revenue. The product mart reads ``lines`` or ``items``."""

    def aggregate_mart(mart: str) -> str:
        padded_keys = (_MART_GROUP_KEYS[mart] + ["NULL"] * 5)[:5]
        columns = ", ".join(
            f"{key}::VARCHAR AS group_{position}"
            for position, key in enumerate(padded_keys, start=1)
        )
        return f"""
            SELECT '{mart}' AS mart, {columns}, sum(line_revenue) AS total_revenue, {ORDER_COUNT},
                sum(quantity)::BIGINT AS total_items
            FROM {product_mart_source if mart == "product_performance" else "lines"}
            GROUP BY {", ".join(_MART_GROUP_KEYS[mart])}"""

    lines = base.join_sales_lines("items", orders)
    return f"(WITH items AS {items}, lines AS {lines} {union_all(map(aggregate_mart, _MART_GROUP_KEYS))})"


_INFERRED_KIND_EXPR = f"""
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'fraction'
        WHEN bool_and({base.parse_iso_date("cell")} IS NOT NULL AND try_cast(cell AS TIMESTAMP) IS NOT NULL)
            FILTER (cell IS NOT NULL) THEN 'temporal'
        ELSE 'text' END"""


def _select_text_values(relation: str, column: str) -> str:
    return f"(SELECT nullif({column}::VARCHAR, '') AS cell FROM {relation})"


def _infer_column_kind(source: Source, column: str) -> str:
    return f"""
        SELECT '{source.name}' AS table_name, '{column}' AS column_name,
            {source.columns.index(column) + 1} AS column_no, {_INFERRED_KIND_EXPR} AS inferred_kind, count(*) AS row_count
        FROM {_select_text_values(source.name, column)}"""


def _typed_load(source: Source) -> str:
    """Profile columns using the export's inferred types. Apply the feed only if no non-text column changes type."""
    upserted = (
        base.upsert_feed(source.name, source.feed, source.key)
        if source.feed
        else f"(FROM {source.name})"
    )
    inferred_types = union_all(
        f"""SELECT '{column}' AS column_name,
            (SELECT {_INFERRED_KIND_EXPR} FROM {_select_text_values(source.name, column)}) AS stored_kind,
            (SELECT {_INFERRED_KIND_EXPR} FROM {_select_text_values(f"(FROM {source.name} UNION ALL FROM upserted)", column)}) AS later"""
        for column in source.columns
    )
    column_stats = union_all(
        f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(cell) AS filled_rows,
            fsum(try_cast(cell AS DOUBLE)) AS total FROM {_select_text_values("stored", column)}"""
        for column in source.columns
    )
    return f"""
        WITH upserted AS {upserted}, kinds AS ({inferred_types}),
        verdict AS (SELECT bool_and(stored_kind IN ('text', later)) FROM kinds),
        stored AS (FROM upserted WHERE (FROM verdict) UNION ALL FROM {source.name} WHERE NOT (FROM verdict))
        SELECT '{source.name}' AS table_name, column_name, stored_kind, row_count, filled_rows,
            if(stored_kind IN ('integer', 'fraction'), total, NULL) AS value_sum
        FROM kinds JOIN ({column_stats}) USING (column_name)"""


def _reload_counts(source: Source) -> str:
    key = source.key
    feed = source.feed or f"(FROM {source.name} LIMIT 0)"
    return f"""
        SELECT '{source.name}' AS table_name, *,
            (SELECT count(*) FROM {source.name} WHERE {key} IS NULL) AS old_keyless,
            (SELECT count(DISTINCT {key}) FROM {source.name}) AS ids,
            (SELECT count(DISTINCT {key}) FROM {feed} ANTI JOIN {source.name} USING ({key})) AS fresh,
            (SELECT count(*) FROM {source.name} ANTI JOIN {feed} USING ({key}))
                + (SELECT count(DISTINCT {key}) FROM {feed}) + keyless AS renewed
        FROM {_raw_counts(source)}"""


def _mart_groups_after_upsert(feed_template: str) -> str:
    """Return SQL for the mart rows after upserting the rows that ``feed_template`` selects from each feed."""
    raw_tables = {
        source.name: base.upsert_feed(
            source.name, feed_template.format(source.feed), source.key
        )
        for source in SOURCES
        if source.feed
    }
    items = base.enrich_items(raw_tables["order_details"], raw_tables["products"])
    return mart_rows(
        items, base.enrich_orders(raw_tables["order_headers"], raw_tables["customers"])
    )


def _value_counts(table_name: str, select_sql: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, column_name, counts[1] AS row_count, counts[2] AS filled_rows,
            counts[3] AS distinct_values
        FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ({select_sql}))
            ON COLUMNS(*) INTO NAME column_name VALUE counts)"""


def _raw_counts(source: Source) -> str:
    """Return SQL for raw row counts before and after the feed upsert, plus null-key, matched and updated counts."""
    key = source.key
    export_count = f"(SELECT count(*) FROM {source.name})"
    if not source.feed:
        return f"(SELECT {export_count} AS exported, {export_count} AS upserted, 0 AS keyless, {export_count} AS known, 0 AS updated)"
    matches = f"FROM {base.latest_records(source.feed, key)} n JOIN {source.name} s ON n.{key} = s.{key}"
    return f"""(
        SELECT {export_count} AS exported, (SELECT count(*) FROM {base.upsert_feed(source.name, source.feed, key)}) AS upserted,
            (SELECT count(*) FROM {source.feed} WHERE {key} IS NULL) AS keyless,
            (SELECT count(DISTINCT n.{key}) {matches}) AS known,
            (SELECT count(DISTINCT n.{key}) {matches} WHERE n IS DISTINCT FROM s) AS updated)"""


_RAW_COUNTS = union_all(
    f"SELECT '{source.name}' AS table_name, * FROM {_raw_counts(source)}"
    for source in SOURCES
)
_CURRENT_ITEMS = base.enrich_items(base.UPSERTED_DETAILS, base.UPSERTED_PRODUCTS)
_CURRENT_ORDERS = base.enrich_orders(base.UPSERTED_HEADERS, base.UPSERTED_CUSTOMERS)

CSV_SCHEMA_INFERENCE = union_all(
    _infer_column_kind(source, column)
    for source in SOURCES
    for column in source.columns
)

CSV_TO_COLUMNAR = "SELECT * FROM customers"

TABLE_OVERWRITE = f"SELECT * REPLACE (price::DOUBLE AS price) FROM {base.latest_records('product_feed', 'product_id')}"

RAW_LAYER_LOAD = f"""
WITH counts AS ({_RAW_COUNTS}),
runs(run_no, table_name, status, new_rows, total_rows) AS (
    SELECT 1, table_name, 'created', exported, exported FROM counts
    UNION ALL SELECT 2, table_name, 'merged', upserted - exported, upserted FROM counts
    UNION ALL SELECT 3, table_name, 'merged', keyless, upserted + keyless FROM counts)
SELECT * FROM runs
UNION ALL SELECT run_no, 'all', NULL, sum(new_rows)::BIGINT, sum(total_rows)::BIGINT FROM runs GROUP BY run_no"""

ENRICHED_LAYER_BUILD = union_all(
    [
        _value_counts(
            "orders_enriched", f"SELECT order_id, {base.ORDER_COLUMNS} FROM {ORDERS}"
        ),
        _value_counts(
            "order_items_enriched", f"SELECT {base.ITEM_COLUMNS} FROM {ITEMS}"
        ),
    ]
)

MART_LAYER_BUILD = f"""
SELECT mart, count(total_orders) AS mart_rows, sum(total_revenue)::DOUBLE AS total_revenue,
    sum(total_items)::BIGINT AS total_items, sum(total_orders)::BIGINT AS summed_orders
FROM (SELECT unnest({list(_MART_GROUP_KEYS)}) AS mart) LEFT JOIN {mart_rows(ITEMS, ORDERS)} USING (mart) GROUP BY mart"""

BATCH_REFRESH = f"""
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM {mart_rows(_CURRENT_ITEMS, _CURRENT_ORDERS)}"""

BATCH_RUN_REPORT = f"""
WITH counts AS ({_RAW_COUNTS}),
rebuilt(run_no, layer, table_name, written) AS (
    SELECT 1, 'silver', 'orders_enriched', count(*) FROM order_headers
    UNION ALL SELECT 1, 'silver', 'order_items_enriched', count(*) FROM order_details
    UNION ALL SELECT 2, 'silver', 'orders_enriched', count(*) FROM {base.UPSERTED_HEADERS}
    UNION ALL SELECT 2, 'silver', 'order_items_enriched', count(*) FROM {base.UPSERTED_DETAILS}
    UNION ALL SELECT 1, 'gold', mart, mart_rows FROM ({MART_LAYER_BUILD})
    UNION ALL SELECT 2, 'gold', mart, count(total_orders) FROM (SELECT unnest({list(_MART_GROUP_KEYS)}) AS mart)
        LEFT JOIN {mart_rows(_CURRENT_ITEMS, _CURRENT_ORDERS)} USING (mart) GROUP BY mart),
runs(run_no, layer, table_name, status, new_rows, updated_rows, unchanged_rows, total_rows) AS (
    SELECT 1, 'bronze', table_name, 'created', exported, 0, 0, exported FROM counts
    UNION ALL SELECT 2, 'bronze', table_name, 'merged', upserted - exported, updated, known - updated, upserted
        FROM counts
    UNION ALL SELECT run_no, layer, table_name, if(run_no = 1, 'created', 'replaced'),
        written - lag(written, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no),
        if(run_no = 1, 0, NULL), if(run_no = 1, 0, NULL), written FROM rebuilt)
SELECT * FROM runs
UNION ALL SELECT run_no, layer, 'all', NULL, sum(COLUMNS('_rows$'))::BIGINT FROM runs GROUP BY run_no, layer"""

BATCH_MERGE_EVERY_LAYER = f"""
WITH runs AS (
    SELECT *, 1 AS run_no FROM {mart_rows(ITEMS, ORDERS)}
    UNION ALL SELECT *, 2 FROM {_mart_groups_after_upsert("(FROM {} WHERE delivery_no <= 3)")}
    UNION ALL SELECT *, 3 FROM {_mart_groups_after_upsert("{}")}),
lasting AS (SELECT * EXCLUDE (run_no), list(run_no) AS run_nos FROM runs GROUP BY ALL)
SELECT * EXCLUDE (run_nos) REPLACE (total_revenue::DOUBLE AS total_revenue),
    CASE WHEN 2 NOT IN run_nos THEN 3 WHEN 1 NOT IN run_nos THEN 2 ELSE 1 END AS changed_in_run
FROM lasting WHERE 3 IN run_nos"""

RELOAD_FULL_EXPORTS = f"""
WITH counts AS ({union_all(map(_reload_counts, SOURCES))})
SELECT 1 AS run_no, table_name, exported AS incoming_rows, ids AS new_ids, 0::BIGINT AS updated_ids,
    0::BIGINT AS unchanged_ids, exported AS total_rows FROM counts
UNION ALL SELECT 2, table_name, exported, 0, 0, ids, exported + old_keyless FROM counts
UNION ALL SELECT 3, table_name, renewed, fresh, updated, ids - updated, upserted + 2 * old_keyless FROM counts"""

LOAD_WITH_INFERRED_TYPES = union_all(map(_typed_load, SOURCES))
