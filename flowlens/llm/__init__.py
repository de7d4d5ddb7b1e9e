"""Jobs that turn a raw document crawl into language-model training data.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them
to whole tables. Nothing outside this subpackage imports it.
"""
