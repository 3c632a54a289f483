"""Pages built around articles whose text is known.  All texts are made up for the test."""

import html
import random
import time

import pytest

from marquee.llm.html_text import main_text

LONG = " ".join(["A sentence of the article, with a comma."] * 10)


@pytest.mark.parametrize("page, text", [
    ("<form action=/x><input name=q><div><h1>Title</h1><p>{}</p><p>Short.</p></div></form>", "Title\n{}\nShort."),
    ("<div class='content has-sidebar'><p>{}</p></div><div class=sidebar><p>Beside it</p></div>", "{}"),
    ("<div class='post no-comments'><p>{}</p></div>", "{}"),
    ("<div class=elementor-widget><div class=elementor-widget><h2>Title</h2></div><p>{}</p></div>", "Title\n{}"),
    ("<nav>Menu</nav><article><section>{}</section><section>Yes.</section><section>No</section></article>", "{}\nYes.\nNo"),
    ("<nav>Menu</nav><div><section>{}</section><section>Yes.</section><section>No</section></div>", "{}\nYes.\nNo"),
    ("<div><div>{}</div><div>Yes.</div><div>That too.</div></div><footer>Imprint</footer>", "{}\nYes.\nThat too."),
    ("<article><p>{}</p></article><section class=comment-list><p>{}</p><p>{}</p></section>", "{}"),
    ("<div class=ad>Buy now, it is cheap.</div><article><h1>Short</h1></article>", "Short"),
])
def test_article_is_kept_whole(page, text):
    assert main_text(f"<body>{page.replace('{}', LONG)}</body>") == text.replace("{}", LONG)


def test_articles_in_varied_pages():
    rng = random.Random(6)
    words = ["tree", "Café", "river,", "x < y", "&", "houses.", "\"so\"", "naïve", "日本"]
    around = ["<nav><a href=/a>Home</a></nav>", "<div class='cookie-banner'><p>We use cookies, all of them.</p></div>", "<aside>{0}</aside>",
              "<ul class=menu><li><a href=/b>Archive, news, more</a></li></ul>", "<script>var a = '<p>{0}</p>';</script>", "<!-- {0} -->",
              "<div id=newsletter-signup><form><label>Mail</label><input></form></div>", "<footer>&copy; Publisher, all rights</footer>"]
    wrappers = ["<article>{}</article>", "<main><div>{}</div></main>", "<div id=content>{}</div>", "<div class='a has-widgets'><div><div>{}</div></div></div>",
                "<table><tr><td>{}</td></tr></table>"]
    for _ in range(300):
        lines = [" ".join(rng.choices(words, k=rng.randint(40, 90))) for _ in range(rng.randint(2, 8))]
        marked = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<div>{}</div>", "<p>\n <b>{}</b></p>", "<blockquote>{}</blockquote>"])
                         .format(html.escape(line).replace(" ", rng.choice([" ", "\n", "  "]))) for line in lines)
        parts = rng.sample(around, 4)
        page = "".join(part.replace("{0}", "text that is no part of it") for part in parts[:2]) + rng.choice(wrappers).format(marked) + "".join(
            part.replace("{0}", "text that is no part of it") for part in parts[2:])
        assert main_text(f"<html><body>{page}</body></html>") == "\n".join(lines), page


def test_deep_and_broken_pages_take_linear_time():
    start = time.process_time()
    assert main_text("<div><p>Some text, here</p>" * 50_000).count("\n") == 49_999
    assert main_text("<div><b><i>" * 20_000 + "</span></em></section>" * 20_000 + "text") == "text"
    assert time.process_time() - start < 15
