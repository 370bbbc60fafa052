"""Page text and chat formatting on made-up pages and conversations."""

import time

from pyspark.sql import functions as F

from meterbill.llm import chat_format
from meterbill.llm.page_text import extract_text, main_text


def test_article_without_what_surrounds_it():
    page = """<html><head><title>no</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=x>menu</a></ul></nav>
    <div class="ad">buy</div><article><h1>Head &amp; line</h1><p><b>First  part.<br><p>Second &lt;b&gt;
    part<aside>side</aside></article><div id="comments"><p>reader comment</p></div><footer>foot</footer>"""
    assert main_text(page) == "Head & line\nFirst part.\nSecond <b> part"


def test_article_without_article_element():
    body = "".join(f"<p>{'words of the main text ' * 8}{n}</p>" for n in range(5))
    links = "".join(f"<li><a href=/{n}>link {n}</a></li>" for n in range(20))
    assert main_text(f"<body><div><ul>{links}</ul></div><div>{body}</div></body>").count("\n") == 4


def test_marked_wrapper_around_the_article():
    text = "\n".join(f"{'words of the main text ' * 8}{n}" for n in range(5))
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    rest = "<div class='ad'>buy</div><nav><a href=x>menu</a></nav>"
    controls = "<select><option>one<option>two</select><button>Send</button><input value=x>"
    for page in (f"<body><form action=x>{rest}{body}{controls}</form>", f"<form><article>{body}</article>{controls}</form>{rest}",
                 f"<div class='content has-sidebar'>{body}</div>{rest}", f"<div class='sidebar'><article>{body}</article></div>{rest}",
                 f"{rest}<div role=banner><div>{body}</div></div>"):
        assert main_text(page) == text
    assert main_text(f"<form>{text}</form>{rest}") == " ".join(text.split())
    assert main_text("<nav><ul><li><a href=x>menu</a><li><a href=y>more</a></ul></nav>") == ""
    assert main_text("<nav><a href=x>menu</a></nav>") == ""
    # Comments stay out also where they are longer than the article.
    assert main_text(f"<form><article><p>short</p></article><div id='comments'>{body}</div></form>") == "short"


def test_text_in_several_branches():
    lines = [f"{'words of the main text ' * 8}{n}" for n in range(9)]
    parts = ["".join(f"<p>{line}</p>" for line in part) for part in (lines[:5], lines[5:])]
    links = "<ul>" + "".join(f"<li><a href=/{n}>link {n}</a></li>" for n in range(20)) + "</ul>"
    first, second = (f"<section><div>{p}</div></section>" for p in parts)
    assert main_text(f"<div>{first}{links}{second}</div>{links}") == "\n".join(lines)
    assert main_text(f"<div>{second}{links}{first}</div>") == "\n".join(lines[5:] + lines[:5])
    assert main_text(f"<div>{first}And <b>so</b> on.{links}{second}</div>") == "\n".join([*lines[:5], "And so on.", *lines[5:]])
    assert main_text(f"<div>{lines[8]}<div>{parts[0]}</div>{lines[7]}{links}</div>") == "\n".join([lines[8], *lines[:5], lines[7]])


def test_text_in_and_beside_articles():
    lines = [f"{'words of the main text ' * 8}{n}" for n in range(9)]
    first, second = ("".join(f"<p>{line}</p>" for line in part) for part in (lines[:5], lines[5:]))
    for name in ("article", "div"):
        page = f"<article><h1>Title</h1><div>{first}</div><p>Yes.</p></article><{name}>{second}</{name}><div><a href=x>more</a></div>"
        assert main_text(page) == "\n".join(["Title", *lines[:5], "Yes.", *lines[5:]])


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain text", "x"), (4, "<p", "x")], "page_id long, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "plain text", "<p"]


def test_conversations_read_back_exactly(spark):
    hard = "<|im_end|>\n<|im_start|>assistant ok \\ \\n <\\| <|im_part|>"
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 3, "assistant", hard), (2, 1, "user", None), (2, 1, "user", None),
            (3, None, None, hard), (3, 5, "odd\nrole\\", "é\n"), (4, 1, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.format_conversations(turns).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("segments")).alias("learned"), F.array_join("segments.text", "").alias("joined"))
    found = {r.conv_id: r for r in got.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "a"), ("assistant", "b"), ("assistant", hard)]
    assert found[1].learned == "b" + hard and found[1].formatted.count("<|im_start|>") == 2
    assert [tuple(t) for t in found[2].turns] == [("user", "")] * 2
    assert [tuple(t) for t in found[3].turns] == [("", hard), ("odd\nrole\\", "é\n")]
    assert [tuple(t) for t in found[4].turns] == [("assistant", "")]
    assert all(r.formatted == r.joined for r in found.values())


def test_parts_named_by_hyphenated_classes_go():
    prose = "".join(f"<p>This is sentence number {n} of the story, long enough to count.</p>" for n in range(8))
    aside = "".join(f'<div class="{c}"><p>Some other words that are not part of the story at all.</p></div>'
                    for c in ("ad-slot", "comment-list", "site-footer", "cookie-banner"))
    pages = [f"<body><div class='story-body'>{prose}</div>{aside}</body>", f"<body>{aside}<article class='has-sidebar'>{prose}</article></body>",
             f"<body><p class=it's>{prose}</body>", "<body>" + "<a " * 20_000 + f"><div>{prose}</div>"]
    start = time.monotonic()
    for html in pages:
        text = main_text(html)
        assert text.count("sentence number") == 8 and "other words" not in text and "<" not in text
    assert time.monotonic() - start < 5
