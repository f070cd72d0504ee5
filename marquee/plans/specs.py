"""Declarative specs of the crawl tables: columns in output order, sites, and per-site rules.

Rule letters: ``T`` scrubs text, ``N`` scrubs a name (spaces kept), ``C`` parses a count,
``D`` reads a score, ``CAP`` applies a caption pattern. Counts are BIGINT, scores DOUBLE and
everything else STRING.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.captions import caption, first_digit_run
from marquee.functions.counts import clean_count, count_from_extract, parse_count_text
from marquee.functions.dates import cjk_date
from marquee.functions.labels import after_first_colon, after_last_colon, before_stop, from_first_digit
from marquee.functions.lists import clean_people, clean_schedule, last_json_entry, pick_entry
from marquee.functions.text import drop_chars, empty_to_null, java_trim, scrub_count_text, scrub_name, scrub_text
from marquee.functions.titles import (
    first_eight_digit_date,
    mangguo_date,
    prefix_date,
    prefix_name,
    youku_name,
)
from marquee.operators.conform import CAP, NULL, C, D, N, T, TableSpec, fill_from_fallback, then

S, L, DB = "string", "bigint", "double"


def _count_after_last_colon(f, col):
    raw = f(col)
    s = scrub_count_text(raw)
    return F.when(raw.isNotNull(), parse_count_text(after_last_colon(s)))


def _count_from_first_digit(f, col):
    raw = f(col)
    return F.when(raw.isNotNull(), parse_count_text(from_first_digit(scrub_count_text(raw))))


def _t_then(fn):
    return lambda f, col: empty_to_null(fn(scrub_text(f(col))))


def _n_no_commas(f, col):
    return drop_chars(scrub_name(f(col), keep_empty=True), ",")


# ---------------------------------------------------------------- songs
SONGS = TableSpec(
    name="songs",
    folder="gequ",
    keys=["artist_name", "song_name", "update_time", "style_classify", "album_counts", "song_counts",
          "mv_counts", "fans_counts", "dynamic_counts", "play_counts", "comment_counts"],
    columns=[
        ("site_name", S, T()), ("album_counts", L, C()), ("mv_counts", L, C()),
        ("update_time", S, then(T(), cjk_date)), ("fans_counts", L, C()), ("song_name", S, N()),
        ("dynamic_counts", L, C()), ("artist_name", S, N()), ("song_counts", L, C()),
        ("style_classify", S, N()), ("play_counts", L, C()), ("comment_counts", L, C()),
    ],
    routes={"xiami_music": "xiami", "douban_music": "douban", "qq_music": "qq", "wangyiyun_music": "wangyi"},
    overrides={"qq": {"update_time": T(), "style_classify": T(), "fans_counts": _count_from_first_digit}},
)

# ---------------------------------------------------------------- artist profiles
ARTISTS = TableSpec(
    name="artist_profiles",
    folder="artist",
    keys=["artist_name", "song_name", "update_time", "style_classify", "album_counts", "song_counts",
          "mv_counts", "fans_counts", "dynamic_counts", "play_counts", "comment_counts"],
    columns=[
        ("site_name", S, T()), ("artist_name", S, N()), ("update_time", S, T()), ("fans_counts", L, C()),
        ("album_counts", L, C()), ("song_counts", L, C()), ("mv_counts", L, C()), ("dynamic_counts", L, C()),
        ("comment_counts", L, C()), ("play_counts", L, C()), ("style_classify", S, T()),
        ("song_name", S, _n_no_commas),
    ],
    routes={"douban_artist": "douban", "xiami_artist": "xiami", "wangyiyun_artist": "wangyi"},
)

# ---------------------------------------------------------------- albums


def _wangyi_comments(f, col):
    raw = f(col)
    return count_from_extract(raw, first_digit_run(raw))


ALBUMS = TableSpec(
    name="albums",
    folder="album",
    keys=["artist_name", "album_name", "publish_time", "publish_company", "score_level", "score_counts",
          "comment_counts", "share_counts", "collect_counts", "fav_counts", "album_counts"],
    columns=[
        ("site_name", S, T()), ("comment_counts", L, C()), ("score_counts", L, C()), ("publish_time", S, T()),
        ("share_counts", L, CAP("single_digit_run", to_count=True)), ("artist_name", S, N()),
        ("collect_counts", L, C()), ("score_level", DB, D()), ("album_name", S, N()), ("fav_counts", L, C()),
        ("publish_company", S, T()), ("album_counts", L, CAP("album_total", to_count=True)),
    ],
    routes={"wangyiyun_album": "wangyi", "xiami_album": "xiami"},
    overrides={
        "wangyi": {"comment_counts": _wangyi_comments, "album_counts": NULL},
        "xiami": {"publish_time": then(T(), cjk_date),
                  "publish_company": lambda f, col: drop_chars(scrub_text(f(col), keep_empty=True), ",")},
    },
)

# ---------------------------------------------------------------- music videos
MUSIC_VIDEOS = TableSpec(
    name="music_videos",
    folder="mv",
    keys=["artist_name", "mv_name", "mv_id", "update_time", "publish_time", "publish_name", "publish_id",
          "style_classify", "introduce", "play_counts", "collect_counts", "fav_counts", "download_counts",
          "comment_counts", "reward_counts", "sub_counts", "fans_counts", "charge_counts", "barrage_counts"],
    columns=[
        ("site_name", S, T()), ("artist_name", S, N()), ("update_time", S, T()), ("mv_name", S, T()),
        ("play_counts", L, C()), ("collect_counts", L, C()), ("fav_counts", L, C()), ("download_counts", L, C()),
        ("publish_time", S, T()), ("comment_counts", L, C()), ("mv_id", S, T()), ("style_classify", S, T()),
        ("reward_counts", L, C()), ("introduce", S, T()), ("publish_name", S, T()), ("publish_id", S, T()),
        ("sub_counts", L, C()), ("fans_counts", L, C()), ("charge_counts", L, C()), ("barrage_counts", L, C()),
    ],
    routes={"letv": "letv", "qq_mv": "qq", "xiami_mv": "xiami", "aiqiyi_mv": "aiqiyi", "bilibili": "bilibili",
            "acfun": "acfun", "music_station": "music_station", "youku_mv": "youku"},
    overrides={
        "aiqiyi": {"publish_time": CAP("published_at"),
                   "introduce": lambda f, col: drop_chars(scrub_text(f(col), keep_empty=True), ",")},
        "bilibili": {"sub_counts": CAP("uploads", to_count=True), "fans_counts": CAP("fans", to_count=True)},
        "music_station": {"publish_time": CAP("published_on")},
        "youku": {"comment_counts": CAP("comments_suffix", to_count=True)},
    },
)

# ---------------------------------------------------------------- movies
_STARS_N = N()
MOVIES = TableSpec(
    name="movies",
    folder="movie",
    keys=["movie_name", "publish_time", "primary_stars", "director", "area", "style_classify", "language",
          "introduce", "index", "duration", "score_level", "play_counts", "comment_counts", "fav_counts",
          "step_counts", "step_count", "score_counts", "fans_counts", "evaluation_counts", "evalution_counts",
          "vote_counts"],
    columns=[
        ("site_name", S, T()), ("movie_name", S, T()), ("publish_time", S, T()), ("primary_stars", S, T()),
        ("director", S, T()), ("area", S, T()), ("style_classify", S, T()), ("language", S, T()),
        ("play_counts", L, C()), ("comment_counts", L, C()), ("introduce", S, T()), ("fav_counts", L, C()),
        ("step_counts", L, C()), ("score_level", DB, D()), ("score_counts", L, C()), ("fans_counts", L, C()),
        ("index", S, T()), ("duration", S, T()), ("evaluation_counts", L, C()), ("vote_counts", L, C()),
    ],
    routes={"souhu_movie": "souhu", "tudou_movie": "tudou", "youku_movie": "youku", "letv_movie": "letv",
            "mangguo_movie": "mangguo", "douban_movie": "douban", "aiqiyi_movie": "aiqiyi",
            "tencent_movie": "qq"},
    overrides={
        "souhu": {"movie_name": CAP("film_title"), "publish_time": CAP("release_date")},
        "tudou": {"movie_name": N(), "publish_time": CAP("tudou_release")},
        "youku": {"movie_name": CAP("after_colon"),
                  "play_counts": CAP("total_plays", zero_on_miss=True),
                  "comment_counts": CAP("comments_label", zero_on_miss=True),
                  "fav_counts": CAP("up_votes", zero_on_miss=True)},
        "letv": {"play_counts": CAP("total_plays_spaced", zero_on_miss=True),
                 "comment_counts": CAP("total_comments_spaced", zero_on_miss=True)},
        "douban": {"area": _t_then(lambda s: pick_entry(s, "country")),
                   "language": _t_then(lambda s: pick_entry(s, "language")),
                   "evaluation_counts": CAP("all_reviews", to_count=True)},
        "aiqiyi": {"primary_stars": _STARS_N, "director": _STARS_N, "step_counts": C("step_count"),
                   "evaluation_counts": C("evalution_counts")},
        "qq": {"primary_stars": _STARS_N, "director": _STARS_N, "step_counts": C("step_count"),
               "evaluation_counts": C("evalution_counts")},
    },
)

# ---------------------------------------------------------------- series


def _souhu_episodes(f, col):
    raw = f(col)
    split = caption(raw, "episodes_split_total")
    whole = caption(raw, "episodes_complete")
    return clean_count(F.coalesce(split, whole))


def _douban_publish_time(f, col):
    raw = f(col)
    s = F.translate(raw, '"[]\n\r,()', "")
    s = F.replace(s, F.lit("\\n"), F.lit(""))
    return empty_to_null(java_trim(s))


def _douban_introduce(f, col):
    return drop_chars(F.translate(scrub_text(f(col), keep_empty=True), "\t", ""), ",")


TV_SERIES = TableSpec(
    name="tv_series",
    folder="tv",
    keys=["tv_name", "tv_counts", "update_counts", "publish_time", "firstplay_time", "score_level",
          "score_counts", "primary_stars", "director", "screenwriter", "style_classify", "area", "language",
          "introduce", "show_introduce", "play_counts", "comment_counts", "fav_counts", "step_counts"],
    columns=[
        ("site_name", S, T()), ("tv_name", S, T()), ("tv_counts", L, C()), ("update_counts", L, C()),
        ("publish_time", S, T()), ("firstplay_time", S, T()), ("score_level", DB, D()), ("score_counts", L, C()),
        ("primary_stars", S, T()), ("director", S, T()), ("style_classify", S, T()), ("area", S, T()),
        ("play_counts", L, C()), ("comment_counts", L, C()), ("fav_counts", L, C()), ("step_counts", L, C()),
        ("introduce", S, T()), ("screenwriter", S, T()), ("language", S, T()),
    ],
    routes={"letv_tv": "letv", "mangguo_tv": "mangguo", "tudou_tv": "tudou", "tencent_tv": "qq",
            "aiqiyi_tv": "aiqiyi", "souhu_tv": "souhu", "youku_tv": "youku", "douban_tv": "douban"},
    overrides={
        "letv": {"tv_counts": CAP("episodes_total", to_count=True),
                 "update_counts": CAP("episodes_aired", to_count=True)},
        "aiqiyi": {"introduce": T("show_introduce")},
        "souhu": {"tv_counts": _souhu_episodes},
        "youku": {"tv_counts": CAP("episodes_complete", to_count=True),
                  "play_counts": CAP("total_plays", zero_on_miss=True),
                  "comment_counts": CAP("comments_label", to_count=True),
                  "fav_counts": CAP("up_votes", to_count=True)},
        "douban": {"tv_counts": lambda f, col: parse_count_text(pick_entry(scrub_text(f(col)), "number")),
                   "publish_time": _douban_publish_time,
                   "firstplay_time": CAP("date_and_region"),
                   "area": lambda f, col: caption(f(col), "date_and_region", 2),
                   "introduce": _douban_introduce,
                   "language": _t_then(lambda s: pick_entry(s, "language"))},
    },
)

# ---------------------------------------------------------------- variety shows


def _aiqiyi_update_time(f, col):
    own = drop_chars(before_stop(scrub_text(f("update_time"), keep_empty=True), "han"), ",")
    area = scrub_name(f("area"))
    from_area = drop_chars(before_stop(scrub_text(f("area"), keep_empty=True), "han"), ",")
    return F.coalesce(own, F.when(area.endswith("期"), from_area))


def _souhu_show_name(f, col):
    name = scrub_name(f(col), keep_empty=True)
    tail = after_last_colon(name, keep_when_missing=True)
    return drop_chars(scrub_text(tail, keep_empty=True), ",")


VARIETY_SHOWS = TableSpec(
    name="variety_shows",
    folder="media_show",
    keys=["show_name", "show_introduce", "update_time", "first_show", "style_classify", "host", "area",
          "tv_station", "score_level", "score_counts", "comment_counts", "play_counts", "fans_counts",
          "fav_counts"],
    columns=[
        ("site_name", S, T()), ("comment_counts", L, C()), ("score_counts", L, C()), ("update_time", S, T()),
        ("play_counts", L, C()), ("fans_counts", L, C()), ("show_introduce", S, T()), ("show_name", S, N()),
        ("style_classify", S, T()), ("host", S, N()), ("area", S, N()), ("score_level", DB, D()),
        ("first_show", S, T()), ("tv_station", S, T()), ("fav_counts", L, C()),
    ],
    routes={"mangguo_show": "mangguo", "tudou_show": "tudou", "tencent_show": "qq", "souhu_show": "souhu",
            "letv_show": "letv", "youku_show": "youku", "aiqiyi_show": "aiqiyi"},
    overrides={
        "souhu": {"show_name": _souhu_show_name},
        "letv": {"comment_counts": _count_after_last_colon, "play_counts": _count_after_last_colon},
        "youku": {"comment_counts": _count_after_last_colon, "play_counts": _count_after_last_colon,
                  "fav_counts": _count_after_last_colon,
                  "show_name": lambda f, col: drop_chars(scrub_name(f(col), keep_empty=True), ":：")},
        "aiqiyi": {"update_time": _aiqiyi_update_time,
                   "show_name": lambda f, col: pick_entry(scrub_name(f(col)), "first")},
    },
)

# ---------------------------------------------------------------- episodes


def _n2(key):
    return lambda f: scrub_name(f(key), "n2")


def _souhu_title(f):
    return empty_to_null(java_trim(F.translate(scrub_name(f("show_name"), "n2"), "\t,", "")))


EPISODES = TableSpec(
    name="episodes",
    folder="media_sp",
    keys=["show_name", "publish_time", "host", "guest", "sp_plays", "comment_counts", "barrage_counts",
          "fav_counts", "step_counts", "discuss_counts", "vote_counts"],
    columns=[
        ("site_name", S, T()), ("show_name", S, N(style="n2")), ("publish_time", S, T()),
        ("host", S, N(style="n2")), ("guest", S, N(style="n2")), ("sp_plays", L, C()), ("comment_counts", L, C()),
        ("barrage_counts", L, C()), ("fav_counts", L, C()), ("step_counts", L, C()), ("discuss_counts", L, C()),
        ("vote_counts", L, C()),
    ],
    routes={"letv_sp": "letv", "mangguo_sp": "mangguo", "tencent_sp": "qq", "souhu_sp": "souhu",
            "youku_sp": "youku"},
    overrides={
        "letv": {"show_name": lambda f, col: prefix_name(_n2("show_name")(f)),
                 "publish_time": lambda f, col: F.coalesce(scrub_text(f(col)), prefix_date(_n2("show_name")(f))),
                 "host": lambda f, col: empty_to_null(before_stop(scrub_text(f(col)), "digit"))},
        "mangguo": {"publish_time": lambda f, col: F.coalesce(scrub_text(f(col)),
                                                              mangguo_date(_n2("show_name")(f)))},
        "qq": {"publish_time": lambda f, col: empty_to_null(before_stop(scrub_text(f(col)), "han"))},
        "souhu": {"show_name": lambda f, col: prefix_name(_souhu_title(f)),
                  "publish_time": lambda f, col: F.coalesce(scrub_text(f(col)), prefix_date(_souhu_title(f))),
                  "comment_counts": CAP("people_and_comments", to_count=True)},
        "youku": {"show_name": lambda f, col: youku_name(_n2("show_name")(f)),
                  "publish_time": lambda f, col: F.coalesce(first_eight_digit_date(scrub_text(f(col))),
                                                            first_eight_digit_date(scrub_text(f("show_name")))),
                  "comment_counts": CAP("comments_suffix", to_count=True)},
    },
)

# ---------------------------------------------------------------- concerts
CONCERTS = TableSpec(
    name="concerts",
    folder="concert",
    keys=["concert_title", "concert_time", "concert_place", "concert_price", "performer", "ship_city",
          "fav_count"],
    columns=[
        ("site_name", S, T()), ("concert_price", S, T()), ("performer", S, N()), ("ship_city", S, T()),
        ("concert_place", S, N()), ("concert_title", S, N()), ("concert_time", S, then(T(), clean_schedule)),
        ("fav_count", S, T()),
    ],
    routes={"yongle_concert": "yongle", "damai_concert": "damai"},
    overrides={"yongle": {"performer": lambda f, col: clean_people(scrub_name(f(col)))}},
)

# ---------------------------------------------------------------- box office


def _takings(f, col):
    raw = f(col)
    last = F.coalesce(last_json_entry(raw), F.lit(""))
    return F.when(raw.isNotNull(), parse_count_text(scrub_count_text(last)))


BOX_OFFICE = TableSpec(
    name="box_office",
    folder="piaofang",
    keys=["site_name", "mv_title", "mv_type", "language", "area", "masterstar", "director", "dist_company",
          "introduce", "first_play_time", "duration", "score_level", "play_amount", "today_piaofang",
          "total_piaofang", "comment_counts", "step_count", "score_counts", "vote_counts", "evalution_counts",
          "fav_counts"],
    columns=[
        ("site_name", S, T()), ("comment_counts", L, C()), ("step_count", L, C()),
        ("mv_type", S, then(T(), after_first_colon)), ("language", S, T()),
        ("area", S, then(T(), after_first_colon)), ("masterstar", S, N()), ("play_amount", L, C()),
        ("today_piaofang", L, _takings), ("introduce", S, T()), ("score_counts", L, C()), ("vote_counts", L, C()),
        ("evalution_counts", L, C()), ("dist_company", S, N()), ("director", S, N()),
        ("first_play_time", S, then(then(T(), after_first_colon), lambda c: empty_to_null(before_stop(c, "han_paren")))),
        ("score_level", DB, D()), ("duration", S, then(T(), after_first_colon)),
        ("total_piaofang", L, _takings), ("fav_counts", L, C()), ("mv_title", S, N()),
    ],
    routes=None,
    fixed_product="china_piaofang",
)

# ---------------------------------------------------------------- social accounts
SOCIAL = TableSpec(
    name="social_accounts",
    folder="weibotieba",
    keys=["artist_name", "tiezi_counts", "fans_counts", "stars_name", "weibo_counts"],
    columns=[("site_name", S, T()), ("artist_name", S, N()), ("tiezi_counts", L, C()), ("fans_counts", L, C())],
    routes={"stars_weibo": "weibo", "baidu_tieba": "tieba"},
    overrides={"weibo": {"artist_name": N("stars_name"), "tiezi_counts": C("weibo_counts")}},
)

INDEX_KEYS = ["site_name", "artist_title", "find_name", "pc_zhishu", "mobile_zhishu", "total_zhihu"]

CRAWL_SPECS = {s.name: s for s in
               [SONGS, ARTISTS, ALBUMS, MUSIC_VIDEOS, MOVIES, TV_SERIES, VARIETY_SHOWS, EPISODES, CONCERTS,
                BOX_OFFICE, SOCIAL]}

# The crawl folder each table job reads, and the sites each folder routes (None: any site).
FOLDER_ROUTES: dict[str, dict[str, str] | None] = {
    s.folder: s.routes for s in CRAWL_SPECS.values()
}
FOLDER_ROUTES["index_mark"] = None
