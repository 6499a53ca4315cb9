"""Operators that prepare text and embeddings for language-model training.

Every module holds one operator with its own interface; ``queries`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""

import sys

from salescast.sources.shipping import ship_by_value

# Python workers get the operators' code with each task and need no installation.
ship_by_value(sys.modules[__name__])
