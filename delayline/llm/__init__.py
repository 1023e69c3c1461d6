"""Operators for preparing language model training data from a text corpus.

Input DataFrames must have ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where
documented. The rest of the library does not depend on this package.
"""

from delayline.session import register_pickle_by_value

register_pickle_by_value(__name__)
