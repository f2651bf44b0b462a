"""Main text of pages written by hand for the test, in layouts that the extractor did not learn from."""

import pytest

from pixelmill.llm import html_text

PROSE = "This is a paragraph of an ordinary article, with a few sentences in it. It goes on for a while."
P = f"<p>{PROSE}</p>"
LINK = '<p>See <a href="/r">the linked report</a> for more.</p>'
MENU = '<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
FOOTER = '<footer class="footer"><p>Copyright 2020 <a href="/t">Terms</a></p></footer>'
COMMENTS = '<section class="comments"><h3>Comments</h3><div class="comment"><p>I liked it a lot, thanks for the story.</p></div></section>'
REPORT = "See the linked report for more."

CASES = [
    (f"<h1>Boats</h1>{P * 3}{LINK}{P * 2}", ["Boats", PROSE, PROSE, PROSE, REPORT, PROSE, PROSE]),
    ("<h1>Boats</h1><p>One short line.</p><p>Another one.</p>", ["Boats", "One short line.", "Another one."]),
    (f"<h1>Boats</h1><p>One short line.</p><p>Another one.</p>{LINK}", ["Boats", "One short line.", "Another one.", REPORT]),
    (f"{P}<figure><img src=a><figcaption>A boat at sea</figcaption></figure>{P}", [PROSE, "A boat at sea", PROSE]),
    (f"{P}<h2>References</h2><ol><li><a href=x>First source, 2001</a></li><li><a href=y>Second source</a> (pdf)</li></ol>",
     [PROSE, "References", "First source, 2001", "Second source (pdf)"]),
    (f"{P}<p><a href=x>Read the whole story in the archive of the paper</a></p>", [PROSE, "Read the whole story in the archive of the paper"]),
    (f'{P}{LINK}<aside class="related"><ul><li><a href=x>Other story</a></li></ul></aside>{P}', [PROSE, REPORT, PROSE]),
    (f"{P}<table><tr><th>Year</th><th>Boats</th></tr><tr><td>2001</td><td>12</td></tr></table>", [PROSE, "Year", "Boats", "2001", "12"]),
]


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>")])
def test_text_with_links_stays_whole(start, end):
    trees = html_text.learned_trees()
    pages = [f"<html><head><title>t</title></head><body>{MENU}{start}{body}{end}{COMMENTS}{FOOTER}</body></html>" for body, _ in CASES]
    assert html_text.main_texts(pages, trees) == ["\n".join(lines) for _, lines in CASES]
