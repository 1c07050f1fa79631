"""Prepare text corpora for language model training: filter, deduplicate, score, mix and pack.

Nothing else in the library depends on this package.
"""

from offblock.session import register_pickle_by_value

register_pickle_by_value(__name__)
