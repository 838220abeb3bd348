"""Page parsing on small pages made up for these tests."""

import datetime as dt

from hourglass.functions.replies import parse_model_responses
from hourglass.sources.store import append_table, read_table_at

T0 = dt.datetime(2026, 4, 1, 9, 0)
SEARCH = "page_id long, item_name string, page_no int, observed_at timestamp_ntz, html string"
LOGIN, EMPTY = '<form id="loginForm"></form>', '<p class="txt_error">nothing found</p>'


def offers(*prices):
    rows = "".join(
        f'<tr><td><span class="starArea">★</span></td><td><p>個数：2こ</p><p>価格：{p}G\n</p><p><a class="strongLnk" href="/c/1/">A&amp;B</a></p></td>'
        "<td>2026/04/01 ～ 2026/04/03</td></tr>" for p in prices)
    return f'<table class="bazaarTable bazaarlist"><tr><th>offer</th></tr>{rows}</table>'


def test_model_replies(spark):
    def envelope(text):
        return '{"outputs": [{"outputs": [{"results": {"message": {"data": {"text": "%s"}}}}]}]}' % text.replace('"', '\\"').replace("\n", "\\n")

    good = '[{"type": "tip", "message": "Rest."}, {"type": "tip", "message": "Walk."}]'
    bodies = [envelope(good), envelope(f"Here:\n```json\n{good}\n```\nBye."), envelope(good[:-8]), '{"error": "busy"}']
    got = parse_model_responses(spark.createDataFrame(list(enumerate(bodies)), "reply_id long, reply string")).collect()
    assert [(r.reply_id, r.position, r.message) for r in got] == [(i, p, m) for i in (0, 1) for p, m in ((1, "Rest."), (2, "Walk."))]
