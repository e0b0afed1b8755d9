import html
import random

from matchlake.llm.page_text import extract_pages, main_text
from tests.llm.rows import prose

PAGES = "page_id long, url string, html string, text string"


def page(blocks, wrap="<article>{}</article>", around=True):
    """A made-up page with a menu, an advert, a sidebar, a form, comments and a footer around its blocks."""
    body = wrap.format("".join(f"<p>{html.escape(b)}</p>" for b in blocks))
    menu = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Menu {i}</a>" for i in range(6)) + "</ul></nav>"
    extra = "<div class='ad'>Buy now</div>", "<aside><p>" + prose(99, 80) + "</p></aside><form><label>Mail</label><input></form>"
    comments = "<section id='comments'><article><p>" + prose(98, 90) + "</p></article></section><footer>&copy; us</footer>"
    before, after = (menu + extra[0], extra[1] + comments) if around else ("", "")
    head = "<html><head><title>Not this</title><style>p{}</style><script>var t='</p>';</script></head><body>"
    return head + before + body + after + "</body></html>"


def test_articles_come_back_whole():
    rng = random.Random(5)
    for seed in range(60):
        blocks = [prose(seed * 50 + i, rng.choice([1, 3, 40, 300])) + rng.choice(["", " <tag> & é", "."]) for i in range(rng.randrange(1, 12))]
        for wrap in ("<article>{}</article>", "<main>{}</main>", "<div id='content'>{}</div>" if len(blocks) > 1 else "<main>{}", "<form><article>{}"):
            if wrap.startswith("<div"):
                blocks = [prose(seed, 60), *blocks, prose(seed + 1, 60)]
            assert main_text(page(blocks, wrap, around=wrap[-1] == ">")) == "\n".join(blocks)


def test_blocks_and_white_space():
    text = main_text("<article><header><h1>A  title</h1></header>One<br>two\n\t three&nbsp;&amp;<b> four</b><ul><li>five<li>six</ul>x</article>")
    assert text == "A title\nOne two three & four\nfive\nsix\nx"
    assert main_text("plain words") == "plain words"
    assert main_text("<p>kept</p><!-- cut") == "kept" and main_text("<p>kept</p><a hre") == "kept"
    assert main_text("<p>1 < 2 & 3") == "1 < 2 & 3"


def test_pages_without_landmarks():
    long = [prose(i, 50) for i in range(3)]
    menu = "".join(f"<a href='{i}'>Link number {i}</a><br>" for i in range(20))
    page = f"<body><div>{menu}</div><h2>Heading</h2>" + "".join(f"<p>{p}</p>" for p in long) + f"<div>{menu}</div></body>"
    assert main_text(page) == "\n".join(["Heading", *long])


def test_odd_pages(spark):
    very_long = "word " * 400_000
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", f"<article>{very_long}", None), (3, "u", "<div>" * 20_000 + "deep", None), (None, "u", "<nav>only</nav>", None)]
    got = extract_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", very_long.strip(), len(very_long) - 1),
        (3, "u", "deep", 4),
        (None, "u", "", 0),
    ]
    assert extract_pages(spark.createDataFrame([], PAGES)).count() == 0
