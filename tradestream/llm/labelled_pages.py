"""Web pages labelled by hand, from which the main-text model learns.

The pages are made up.  ``data-text`` marks elements whose blocks are main text, and ``data-rest``
marks elements inside or outside them that are not; the nearest mark around a block counts.
"""

_LONG = (
    "The river rose again in spring, and the town moved its market to the hill. Nobody had planned for a second flood, "
    "but the stalls were up within a week, and most traders stayed there afterwards."
)
_PLAIN = "It was late, and the last train had gone. They walked."
_WIDE = "Una ciudad pequeña puede cambiar mucho en diez años, si la gente se queda y trabaja. " * 6

PAGES = [
    f"""<body data-rest><nav><ul><li><a href="/">Home</a></li><li><a href="/a">News</a></li><li><a href="/b">Town</a></li></ul></nav>
    <div class="ad">Buy new boots today. Half price.</div><article data-text><h1>The market on the hill</h1><p>{_LONG}</p><p>{_PLAIN}</p>
    <p><b>Later on.<br><p>{_WIDE}</p></article><footer>&copy; The Town Paper, all rights reserved.</footer></body>""",
    f"""<body data-rest><header><a href="/">Logo</a><p>Daily notes from the coast</p></header><div id="cookie-notice"><p>We use cookies to improve
    this site. By staying you agree.</p><button>Accept</button></div><main data-text><h1>Boats</h1><p>{_WIDE}</p><h2>Nets</h2><ul><li>Cotton nets
    last two years.</li><li>Nylon nets last ten.</li></ul><p>{_LONG}</p></main><aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm
    warning</a></li><li><a href="/2">Harbour fees</a></li></ul></aside><footer><p>Contact</p><p>Imprint</p></footer></body>""",
    f"""<body data-rest><div class="menu"><a href="/">Start</a> <a href="/x">Shop</a></div><div class="content" data-text><h1>Bread</h1><p>{_PLAIN}</p>
    <p>{_LONG}</p><blockquote>Good flour is half the work.</blockquote><div class="advert banner" data-rest><p>Sponsored: the best ovens of the year,
    now with free delivery to your door.</p></div><p>{_PLAIN}</p></div><div class="comments"><h3>Comments</h3><div class="comment"><p>I tried this
    and it worked very well for me, thank you for writing it down.</p></div><div class="comment"><p>{_PLAIN}</p></div></div></body>""",
    f"""<body data-rest><header class="site-header"><nav class="top-menu"><a href="/">A</a><a href="/b">B</a></nav></header><article data-text>
    <header><h1>Winter roads</h1></header><section><p>{_LONG}</p><p>{_LONG}</p></section><section id="comments" data-rest><p>{_LONG}</p><p>First!</p>
    </section></article><form class="newsletter"><label>Your address</label><p>Subscribe to our letter and never miss a story.</p></form>
    <footer class="site-footer"><ul><li><a href="/t">Terms</a></li></ul></footer></body>""",
    f"""<body data-rest><div id="header"><h2>The Garden Blog</h2></div><div id="main" data-text><div class="post"><h1>Pears</h1><p>{_PLAIN}</p><p>{_WIDE}</p>
    <table><tr><td>Conference</td><td>October</td></tr></table></div></div><div id="sidebar" class="widget"><p>About me: I write about trees and
    soil, and I live by the sea.</p><h3>Related posts</h3><ul><li><a href="/p">Apples</a></li></ul></div><div id="footer"><p>Theme by nobody.</p></div></body>""",
    f"""<body data-rest><div class="notice alert"><p>This site will be down on Sunday from two to four.</p></div><form action="/search"><p>Search the
    archive</p><label>Words</label></form><article class="story" data-text><h1>Letters</h1><p>{_PLAIN}</p><pre>Dear all,</pre><p>{_PLAIN}</p>
    <aside data-rest><p>{_PLAIN}</p><a href="/more">Read more</a></aside><p>{_LONG}</p></article><div class="share social"><a href="/s">Share</a></div>
    <div class="ads"><p>{_PLAIN}</p></div><footer><p>{_PLAIN}</p></footer></body>""",
    f"""<body data-rest><nav><a href="/">Inicio</a></nav><div class="ad">{_PLAIN}</div><article data-text><h1>Pan</h1><p>Sí.</p></article>
    <section class="comments"><p>{_WIDE}</p></section><div class="promo"><p>{_LONG}</p></div><footer>&copy; 2020 &middot; {_LONG}</footer></body>""",
    f"""<body data-rest><ul class="breadcrumb"><li><a href="/">Home</a></li><li>Tools</li></ul><div class="entry-content" data-text><h1>Saws</h1>
    <p>{_LONG}</p><h3>Care</h3><p>Oil them.</p><ol><li>Wipe the blade.</li><li>Hang it up dry.</li></ol></div><div class="pagination"><a href="/2">
    Next</a></div><div class="login form"><p>Sign in to save this page for later.</p></div><aside><p>{_LONG}</p></aside></body>""",
    # Pages that break off inside their text.
    f"""<body data-rest><nav><ul><li><a href="/">Home</a></li><li><a href="/a">Maps</a></li></ul></nav><div class="ad">{_PLAIN}</div><article data-text>
    <h1>Fences</h1><p><b>{_PLAIN}<br><p>{_LONG}</p><p>{_PLAIN}</p><p>A fence that nobody""",
    f"""<body data-rest><header><a href="/">Back</a></header><main data-text><h1>Wells</h1><p>{_WIDE}</p><p>Water</p><p>{_LONG}""",
]
