"""Labelled pages that the main-text model is trained on.

All pages are made up. ``*`` marks the start of a block that belongs to the article; the model never sees it.
``{p}`` stands for a sentence or more of prose, ``{w}`` for one or two words.
"""

PAGES = """
<head><title>{w}</title></head><body><nav><ul><li><a href=/>{w}</a></li><li><a href=/b>{w}</a></li><li><a href=/c>{w}</a></li></ul></nav><div class="ad">{p}</div><article><h1>*{w}</h1><p>*{p}</p><p>*{w}.</p><p>*{p}</p></article><footer>&copy; {w} {p}</footer></body>
<body><header><a href=/>{w}</a><p>{w}</p></header><main><h1>*{p}</h1><p>*{p}<br>{p}</p><ul><li>*{w}</li><li>*{p}</li></ul></main><aside><h3>{w}</h3><p>{p}</p></aside><footer><p>{p}</p></footer></body>
<body><div id="menu"><a>{w}</a><a>{w}</a></div><div id="content"><h1>*{w}</h1><p>*{p}</p><blockquote>*{p}</blockquote><p>*{p}</p></div><div id="sidebar"><h4>{w}</h4><ul><li><a>{w}</a></li><li><a>{p}</a></li></ul></div><div id="footer">{p}</div></body>
<body><div class="cookie-notice"><p>{p}</p><button>{w}</button></div><div class="navbar"><a>{w}</a></div><div class="post-body"><h2>*{w}</h2><p>*{p}</p><p>*{p}</p></div><div class="comments"><h3>{w}</h3><p>{p}</p><p>{p}</p></div><div class="footer">{w}</div></body>
<body><nav><a>{w}</a></nav><article><h1>*{w}</h1><p>*{p}</p><div class="ad">{p}</div><p>*{p}</p><div class="share"><a>{w}</a><a>{w}</a></div><p>*{w}.</p><section class="comments"><p>{p}</p><div class="comment">{p}</div></section></article><footer>{w}</footer></body>
<body><header><h1>{w}</h1><nav><a>{w}</a></nav></header><article><header><h1>*{w}</h1></header><p>*{p}</p><h2>*{w}</h2><p>*{p}</p><table><tr><td>*{w}</td><td>*{w}</td></tr></table></article><aside class="related"><a>{p}</a></aside><form><label>{w}</label><button>{w}</button></form><footer>{p}</footer></body>
<body><div class="banner notice">{p}</div><section class="article"><p>*{p}</p><p>*{p}</p><pre>*{p}</pre></section><div class="newsletter"><p>{p}</p><form><p>{p}</p></form></div><div class="copyright">{p}</div></body>
<body><ul class="breadcrumb"><li><a>{w}</a></li><li>{w}</li></ul><div class="entry-content"><p>*{p}</p><figure><figcaption>*{p}</figcaption></figure><p>*{p}</p></div><div class="sponsored advert"><p>{p}</p></div><div class="widget"><p>{p}</p></div></body>
<body><div class="promo">{p}</div><div role="main" class="story"><h1>*{w}</h1><p>*{p}</p><p>*{p}</p><p>*{w}</p></div><ol id="comment-list"><li>{p}</li><li><p>{p}</p></li></ol><div class="legal">{p}</div></body>
<body><p>*{p}</p><p>*{p}</p><p>*{p}</p><p>*{p}</p></body>
<body><h1>*{w}</h1><p>*{p}</p><p>*{p}</p><div><a>{w}</a><a>{w}</a></div></body>
<body><div><a>{w}</a> <a>{w}</a> <a>{w}</a></div><div><h1>*{w}</h1><div>*{p}</div><div>*{p}</div></div><div>&copy; {w}</div></body>
<body><nav class="menu"><p>{p}</p></nav><article><p>*{p}</p></article><div class="popup consent">{p}</div><div class="ads">{w}</div><footer><nav><a>{w}</a></nav><p>{p}</p></footer></body>
*{p} {p}
*{p}<br>{p}
<p>*{p}</p>
<body><div class="x">*{p}</div><div class="y">*{p}</div></body>
<body><article><h1>*{p}</h1><p>*{w}</p><p>*{w}</p><p>*{w}</p></article><section id="responses"><h3>{w}</h3><article class="comment"><p>{p}</p></article><article class="comment reply"><p>{p}</p></article></section></body>
<body><div class="alert warning">{p}</div><article class="post"><p>*{p}</p><aside>{p}</aside><p>*{p}</p><div class="tags"><a>{w}</a></div><form class="search"><p>{p}</p></form></article></body>
<body><header><p>{w}</p></header><section><h2>*{w}</h2><p>*{p}</p><p>*{p}</p></section><section><h2>*{w}</h2><p>*{p}</p></section><footer>{w}</footer></body>
<body><section><h1>*{w}</h1><p>*{p}</p><p>*{p}</p></section><div class="comments"><div><p>{p}</p></div><div><p>{p}</p></div></div></body>
""".strip().split("\n")

# Common names of blocks with comments, adverts, notices and links to other pages.
BESIDE_NAMES = (
    "comments comment disqus thread replies reply discussion responses respond feedback reviews guestbook "
    "ads advert adsbygoogle taboola outbrain promoted sponsored partner gdpr consent newsletter related recommended trending"
).split()
# ``{n}`` stands for such a name: inside the element that holds the article, and after it.
BESIDE_PAGES = """
<body><div><div class="body"><h2>*{w}</h2><p>*{p}</p><p>*{p}</p><div class="{n}"><div><p>{p}</p></div><div><p>{p}</p></div></div></div></div><footer>{w}</footer></body>
<body><article><p>*{p}</p><div id="{n}"><p>{p}</p></div><p>*{p}</p></article><div class="{n}"><p>{p}</p><p>{p}</p></div></body>
""".strip().split("\n")
PAGES += [page.replace("{n}", name) for page in BESIDE_PAGES for name in BESIDE_NAMES]
