"""Layout, visibility and running time of rendered pages."""

import time

import pytest

from lakeworks.llm.html import DEEPEST, render


def test_cells_that_cover_columns_and_rows_keep_the_others_aligned():
    assert render("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>") == "ab    c\n1  2  3"
    assert render("<table><tr><td rowspan=2>ab<td>c<tr><td>2<td>3<tr><td>x<td>y</table>") == "ab  c\n    2  3\nx   y"
    assert render("<table><tr><td colspan=x>a<td rowspan=0>b<tr><td>c<td>d</table>") == "a  b\nc     d"


def test_closed_dialogs_and_details_are_hidden():
    page = "a<details><summary>more</summary>gone<p>gone</p></details>b<dialog>gone</dialog>"
    assert render(page) == "a\nmore\nb"
    assert render("<details open><summary>more</summary>seen</details><dialog open>too</dialog>") == "more\nseen\ntoo"
    assert render("<details hidden><summary>gone</summary></details><details><p>gone</p><summary>s</summary><summary>gone</summary></details>c") == "s\nc"


def test_quotes_delimit_values_only_after_an_equals_sign():
    assert render('<p class=a">one</p><p title="a > hidden b">two</p>') == "one\n\ntwo"


def test_text_in_tables_nested_too_deep_is_kept():
    page = "<table><tr><td>w" * (3 * DEEPEST)
    assert render(page).count("w") == 3 * DEEPEST


@pytest.mark.parametrize("part", ["<a ", "<div>x", '<a b="', "<p>x<div>", "<ul><li>x", "<table><tr><td>x", "<tr><td>a<td>b", "<!", "</p><b>", "<td rowspan=9>x"])
def test_time_grows_with_the_length_of_broken_pages(part):
    started = time.process_time()
    render("<table>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20
