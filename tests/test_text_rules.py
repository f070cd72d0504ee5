"""Scrubbing, blank checks and count parsing of scraped fields."""

from __future__ import annotations

from tests.helpers import column_values

from marquee.functions.counts import clean_count
from marquee.functions.text import java_trim, missing, scrub_count_text, scrub_name, scrub_text


def test_scrub_text_glues_list_entries(spark):
    got = column_values(spark, scrub_text, ['["a b","c"]', '["A / B"]', '[" "]', "[]", None, '["x\\ty"]'])
    assert got == ["ab,c", "AB", None, None, None, "xy"]


def test_scrub_name_keeps_spaces(spark):
    got = column_values(spark, lambda c: scrub_name(c, "n"), ['["Tall 5\'9\\""]', '["A / B"]', '[" Lin Yi "]'])
    assert got == ["Tall 5'9,", "AB", "Lin Yi"]
    got2 = column_values(spark, lambda c: scrub_name(c, "n2"), ['["Tall 5\'9\\\\"]', '["a b"]'])
    assert got2 == ["Tall 5'9", "ab"]


def test_blank_check_only_for_exact_blank_array(spark):
    got = column_values(spark, missing, ['[""]', "[]", '[" "]', None, '["1"]'])
    assert got == [None, "[]", '[" "]', None, '["1"]']


def test_counts_expand_units_and_round_half_up(spark):
    raw = ['["1,234"]', '["12.5万"]', '["30亿"]', "[]", '[" "]', '["暂无"]', '["1.2.3万"]', '["1.23456万"]',
           '["1，234"]', None, '["-"]', '["0.5"]']
    got = column_values(spark, clean_count, raw)
    assert got == [1234, 125000, 3000000000, 0, 0, None, None, 12346, 1234, None, None, 1]


def test_count_scrub_drops_both_commas(spark):
    assert column_values(spark, scrub_count_text, ['["1,2，3"]']) == ["123"]


def test_java_trim_strips_control_characters(spark):
    assert column_values(spark, java_trim, ["\t a \r\n", "\x01b\x02", "  "]) == ["a", "b", ""]


def test_texts_without_slashes_are_scrubbed_as_others(spark):
    # A slash pair at the end leads through all deletions and leaves nothing behind itself.
    texts = ['["a b",\t"c d"]', "  x ，y,\n z ", "[[]]", "", " \x01 ", "é 日本 \U0001F600"]
    for rule in (scrub_text, scrub_name, scrub_count_text):
        assert column_values(spark, rule, texts) == column_values(spark, rule, [f"{t}//" for t in texts])
