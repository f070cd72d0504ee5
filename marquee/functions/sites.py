"""Site labels, routes and id decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Database site ids 1-7 and the site names they stand for.
SITE_ID_LABELS = {
    "1": "爱奇艺",
    "2": "腾讯视频",
    "3": "虾米音乐",
    "4": "永乐票务",
    "5": "大麦网",
    "6": "中国票房",
    "7": "百度贴吧",
}


def decode_site_ids(c: Column, labels: dict[str, str] | None = None) -> Column:
    """Map known ids to labels; any other value passes through unchanged and null stays null."""
    labels = SITE_ID_LABELS if labels is None else labels
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def route(c: Column, routes: dict[str, str]) -> Column:
    """The product folder of a site name, or null for a site the table does not take."""
    lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return F.try_element_at(lookup, c)


def _site_label_select(table: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SITE_ID_LABELS.items())
    return (f"SELECT '{table}' AS source_table, id, site_id, CASE site_id {cases} ELSE site_id END AS site_label "
            f"FROM {table}")


# DuckDB statement of what the site-id decoding returns over the four database copies.
SITE_ID_LABELS_SQL = "\nUNION ALL\n".join(
    _site_label_select(t) for t in ("legacy_series", "legacy_movies", "legacy_shows", "legacy_concerts")
)
