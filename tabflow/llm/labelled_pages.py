"""Labelled pages that the page model is trained on.

All pages are made up for training.  `data-main` says whether an element and
what it holds is main text.  Whole pages come first; more are composed from
articles, the elements that hold them, and what stands around them.
"""

from __future__ import annotations

from itertools import product

WHOLE_PAGES = (
    ('<html><head><title>Bees</title></head><body>'
     '<header class="site-header"><div class="logo">Garden Notes</div><nav class="menu"><ul><li><a href="/">Home</a>'
     '</li><li><a href="/a">About</a></li><li><a href="/c">Contact</a></li></ul></nav></header>'
     '<div class="cookie notice">We use cookies to make this site work. <button>Accept</button></div>'
     '<article data-main="1"><h1>Bees in spring</h1><p>The first bees leave the hive when the air is warm enough, and '
     'they look for willow and hazel.</p><p>They need water too.</p><h2>What to plant</h2>'
     '<p>Crocus, heather and fruit trees feed them for weeks, long before the meadows are in bloom and the summer '
     'flowers open.</p><ul><li>Crocus</li><li>Heather, which flowers early</li></ul></article>'
     '<section class="comments" id="comments"><h3>Comments</h3><div class="comment">'
     '<p>Great article, thank you for writing about this!</p></div><div class="comment">'
     '<p>My willow is already full of bees this week.</p></div></section>'
     '<footer><p>All rights reserved.</p><a href="/p">Privacy</a></footer></body></html>'),
    ('<body><nav><ul><li><a href="/x">News</a></li><li><a href="/y">Sport</a></li><li><a href="/z">Weather</a></li>'
     '</ul></nav><div class="ad">Buy now, only today.</div>'
     '<article data-main="1"><h1>Bridge reopens</h1><p><b>The old bridge is open again.<br>'
     '<p>Work took two years, and the town paid most of the cost from its savings.</p><p>Short.</p>'
     '<div class="ad" data-main="0">Cheap flights to the sea, book now.</div>'
     '<p>The mayor thanked the builders, who had worked through two hard winters and a flood.</p></article>'
     '<footer>&copy; example.org &middot; The old bridge is open again.</footer></body>'),
    ('<body><div id="header"><h1>The Daily Page</h1><form action="/s"><label>Search the site</label><input name="q">'
     '</form></div>'
     '<div id="content"><div class="post" data-main="1"><h2>Baking bread</h2>'
     '<p>Mix flour, water and salt, and leave the dough to rest for an hour in a warm place.</p>'
     '<blockquote>Good bread takes time, and a hot oven.</blockquote><p>Bake it until the crust is dark.</p><table>'
     '<tr><td>Flour</td><td>500 g</td></tr><tr><td>Water</td><td>350 g</td></tr></table></div>'
     '<div class="sidebar"><h3>Related posts</h3><ul><li><a href="/1">Ten cakes for autumn</a></li><li>'
     '<a href="/2">How to store flour</a></li></ul><p>Sign up for our newsletter and never miss a post.</p></div></div>'
     '<div id="footer"><p>Contact us at the office. Terms of use apply to all content on this site.</p></div></body>'),
    ('<body><header><p>Welcome to the museum\'s pages, open daily from nine to five.</p></header><main data-main="1">'
     '<h1>A new wing</h1><section><p>The new wing shows ships and sea charts from four centuries.</p>'
     '<p>Visitors can walk through a cabin built to its full size, with the tools that sailors used at sea.</p>'
     '</section><aside class="promo" data-main="0"><p>Visit our shop for gifts, books and posters.</p></aside>'
     '<section><h2>Opening</h2><p>It opens in May.</p></section><form data-main="0">'
     '<p>Leave your email address to hear from us.</p></form></main>'
     '<aside><h4>Popular</h4><ul><li><a href="/q">Night tours</a></li></ul>'
     '<p>Our guides speak six languages and know every room of the house.</p></aside><footer><ul><li>'
     '<a href="/i">Imprint</a></li></ul><p>Registered charity since 1950, and open to everyone.</p></footer></body>'),
    ('<body><div class="banner advert"><p>The best phones at the lowest prices, delivered to your door tomorrow.</p>'
     '</div><div class="nav breadcrumb"><a href="/">Start</a> &gt; <a href="/k">Climate</a></div>'
     '<div class="article-body" data-main="1"><p>Glaciers in the valley have lost a third of their length since '
     'measurements began, a new report says.</p><p>Researchers compared old photographs with pictures taken from the '
     'air.</p><figure><figcaption>The valley in 1900.</figcaption></figure><pre>year  length</pre><dl><dt>Ice</dt>'
     '<dd>Frozen water that moves slowly downhill.</dd></dl></div>'
     '<div class="share social"><a href="/t">Share</a></div><div class="subscribe newsletter">'
     '<p>Get our best stories by mail every morning, free of charge.</p></div><div id="disqus" class="comments"><ol>'
     '<li><p>I have walked there every summer and the change is plain to see for anybody.</p></li><li><p>Thanks.</p>'
     '</li></ol></div>'
     '<div class="cookie-banner popup"><p>This site stores data on your device. You can change your choice at any '
     'time in the settings.</p></div><footer class="footer"><div>Made by the climate desk.</div></footer></body>'),
    ('<body><nav><a href="/en">English</a><a href="/de">Deutsch</a></nav><article data-main="1"><header>'
     '<h1>River walk</h1></header><p>The path follows the river for nine miles and passes two mills.</p><div>'
     '<p>Boots are a good idea after rain.</p><h3>Getting there</h3><p>Buses run every hour from the station square.'
     '</p></div><div class="related" data-main="0"><h3>Read more</h3><ul><li><a href="/r">Hill walks</a></li></ul>'
     '</div><section class="comments replies" data-main="0"><h3>Replies</h3>'
     '<p>We did this walk last week and it was lovely, but take some food with you.</p></section></article>'
     '<div class="notice alert"><p>The office is closed on Monday because of a public holiday.</p></div><footer>'
     '<p>Walks for everyone, since 1990.</p></footer></body>'),
    ('<body><div class="top bar toolbar"><a href="/l">Log in</a> <a href="/n">Sign up</a></div>'
     '<div class="consent gdpr"><p>We and our partners store information on your device to show you better adverts.'
     '</p></div><div class="container"><main class="content" data-main="1"><div class="entry story"><h1>Night trains'
     '</h1><p>Sleeper trains are back on three routes, and tickets for the summer sold out within a day.</p><p>Yes.'
     '</p><div class="sponsored ads" data-main="0"><p>Win a holiday for two with our partner, entries close on Friday '
     'at noon.</p></div><div class="newsletter signup" data-main="0">'
     '<p>Get one good story a day by mail, free of charge.</p></div>'
     '<p>The carriages are forty years old but freshly painted.</p><nav class="pagination" data-main="0">'
     '<a href="/2">Next page</a></nav></div></main><div class="widget trending"><h4>Trending</h4>'
     '<p>The ten best views from a train window, as chosen by our readers last year.</p></div></div>'
     '<div class="bottom legal disclaimer"><p>Prices may change. The publisher takes no liability for the content of '
     'linked pages.</p></div></body>'),
    ('<body><aside class="sidebar left"><p>About the author: she has written about birds and woods for many years.'
     '</p></aside><article data-main="1"><h1>Owls</h1><p>Owls hear a mouse under a foot of snow.</p>'
     '<aside data-main="0"><p>More on birds in our shop, with books, posters and nesting boxes for every garden.</p>'
     '</aside><footer data-main="0"><p>Filed under birds, woods and winter.</p></footer>'
     '<p>They fly without a sound, because the edges of their feathers are soft.</p>'
     '<div class="comment reply" data-main="0"><p>I saw one last night on my way home from work, sitting on the '
     'fence.</p></div></article><section id="comments" class="comment-list discussion responses">'
     '<article class="comment" data-main="0"><p>We have had a pair in the barn for years, and the mice are gone.</p>'
     '</article><article class="comment" data-main="0"><p>Lovely.</p></article></section><form>'
     '<p>Write a comment. Your address will not be published.</p></form></body>'),
    ('<html><body><div class="content" data-main="1"><p>This page holds nothing but one plain paragraph of text.</p></div>'
     '</body></html>'),
    ('<body><div data-main="1"><p>A short note on tides, without any headline.</p><p>The sea rises and falls twice a day.</p>'
     '</div></body>'),
    ('<body><header><h1>Town Library</h1><h2>Books for all</h2></header><div id="main" data-main="1"><h1>Reading week</h1>'
     '<p>Schools and the library read together for a week.</p></div><section class="comments"><h2>3 comments</h2>'
     '<div class="comment"><h4>Reader</h4><p>My children loved it and want to come back soon.</p></div></section></body>'),
)

#: What holds an article, with the tags of the body around it.
HOLDERS = (
    ('<body>', '<div data-main="1">{}</div>'),
    ('<body data-main="1">', '{}'),
    ('<body>', '<div class="post" data-main="1">{}</div>'),
    ('<body>', '<section data-main="1">{}</section>'),
    ('<body>', '<div><div><div data-main="1">{}</div></div></div>'),
    ('<body>', '<div class="row"><div class="column" data-main="1">{}</div><div class="column sidebar"><p>More stories like this one come by '
               'letter every month.</p></div></div>'),
    ('<body>', '<div class="page"><div><div data-main="1">{}</div><div class="sidebar"><p>Write to us if you want to hear more of this.</p></div>'
               '</div></div>'),
    ('<body class="page">', '<table><tr><td data-main="1">{}</td></tr></table>'),
    ('<body>', '<main data-main="1"><div class="text">{}</div></main>'),
)

ARTICLES = (
    '<p>The harbour froze over for the first time in thirty years, and children skated between the boats until it was dark.</p>'
    '<p>Nobody was hurt.</p><p>By Friday the ice had gone.</p>',
    '<h1>Repairing a clock</h1><p>Take the back off and look for dust before you touch a screw.</p><ul><li>A soft brush</li>'
    '<li>One drop of oil for each wheel, and no more than that</li></ul><p>Then wait a day.</p>',
    '<h2>Salt</h2>Salt was once carried over the mountains on foot, in loads of forty pounds and for little pay.'
    '<p>Roads came late, and with them <a href="/trade">traders</a> from the coast who sold it for half the price.</p>',
    '<h1>A year on the island</h1>' + 12 * (
        '<p>The boat comes on Tuesdays if the wind allows it, and brings letters, flour and lamp oil. On other days there is the '
        'radio, the garden behind the wall and the long way round the cliffs, which takes from breakfast until the light goes.</p>'
        '<p>We counted the birds again.</p><p>In the evening the fog came in from the west and stayed for a week.</p>'),
)

#: What stands before and after an article; none of it is main text.
SURROUNDINGS = (
    ('<ul data-main="0"><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>',
     '<p class="copyright" data-main="0">All rights reserved.</p>'),
    ('<nav data-main="0"><a href="/">Start</a> <a href="/all">All texts</a></nav>',
     '<footer data-main="0"><p>Written and printed in a small house by the sea.</p></footer>'),
    ('<div class="menu" data-main="0"><a href="/">Home</a> | <a href="/about">About us</a></div>',
     '<div class="comments" data-main="0"><p>I remember that winter well, my father took us out on the ice.</p><p>So do I.</p></div>'
     '<div data-main="0"><a href="/prev">Previous text</a> <a href="/next">Next text</a></div>'),
    ('<div class="top" data-main="0"><p>You are reading an old page of this site, which is no longer looked after.</p></div>',
     '<section class="comments" data-main="0">' + 12 * (
         '<div class="comment"><p>We lived there as children, and I can tell you that the boat never came on time. My brother once '
         'waited on the pier from Monday to Thursday with a sack of wool, and then went home and made jumpers for the whole school.</p>'
         '<p>Thanks for bringing it all back.</p></div>') + '</section>'),
    ('<header data-main="0"><h1>Notes</h1><p>Small things, written down every week since the spring of 1998.</p></header>',
     '<aside data-main="0"><p>Like what you read? Tell a friend, or write to us.</p></aside><form data-main="0"><p>Your address</p></form>'),
)

#: Whole pages are repeated, since the composed ones resemble each other and are many.
LABELLED_PAGES = 6 * WHOLE_PAGES + tuple(
    body + before + holder.format(article) + after + '</body>'
    for (body, holder), article, (before, after) in product(HOLDERS, ARTICLES, SURROUNDINGS))
