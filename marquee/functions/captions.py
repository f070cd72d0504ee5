"""Values pulled out of site captions such as ``["共41张专辑"]`` or ``["总播放数：1,200"]``.

Each pattern runs on the field's JSON text, unscrubbed, between the opening ``["`` and the closing
``"]`` of the array, so a bare string or a differently shaped array does not match. A miss is null.
The colons below are full-width and the spaces belong to the captions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Caption patterns as the sites print them: (pattern, group holding the value, drop commas after).
CAPTIONS: dict[str, tuple[str, int, bool]] = {
    "album_total": (r"共(.*)张专辑", 1, False),
    "single_digit_run": (r"[^0-9]*([0-9]+)[^0-9]*", 1, False),
    "published_at": (r"发布时间：(.*)", 1, True),
    "published_on": (r"发布于(.*)", 1, True),
    "fans": (r"粉丝：(.*)", 1, True),
    "uploads": (r"投稿：(.*)", 1, True),
    "comments_suffix": (r"(.*)次评论", 1, True),
    "film_title": (r"电影：(.*)", 1, False),
    "release_date": (r"上映时间：(.*)", 1, False),
    "tudou_release": (r"土豆上映：(.*)", 1, False),
    "after_colon": (r"：(.*)", 1, True),
    "comments_label": (r"评论：(.*)", 1, True),
    "total_plays": (r"总播放数：(.*)", 1, True),
    "up_votes": (r"顶：(.*)", 1, True),
    "total_comments_spaced": (r"总评论数： (.*)", 1, True),
    "total_plays_spaced": (r"总播放量： (.*)", 1, True),
    "all_reviews": (r"全部 (.*) 条", 1, True),
    "people_and_comments": (r"\((.*)人参与，(.*)条评论\)", 2, True),
    "episodes_total": (r".*共(.*)集", 1, False),
    "episodes_aired": (r"更新至(.*)集 / 共.*", 1, False),
    "episodes_complete": (r"(.*)集全", 1, False),
    "episodes_split_total": (r'.*","/(.*)集 周.*', 1, False),
    "date_and_region": (r"(.*)\((.*)\)", 1, False),
}


def caption(raw: Column, name: str, group: int | None = None) -> Column:
    """Apply a caption pattern to a field's JSON text; the helpers' quote and ``\\n`` removal and
    the pattern's comma rule follow. A miss or an empty capture is null."""
    pattern, default_group, drop_commas = CAPTIONS[name]
    full = r'\["' + pattern + r'"\]'
    g = default_group if group is None else group
    hit = raw.rlike(full)
    value = F.regexp_extract(raw, full, g)
    value = F.replace(F.replace(value, F.lit('"'), F.lit("")), F.lit("\\n"), F.lit(""))
    if drop_commas:
        value = F.replace(value, F.lit(","), F.lit(""))
    return F.when(hit, F.nullif(value, F.lit("")))


def first_digit_run(raw: Column) -> Column:
    """The first run of digits anywhere in the field, or null."""
    return F.nullif(F.regexp_extract(raw, r"([0-9]+)", 1), F.lit(""))
