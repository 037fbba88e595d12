"""Prepare text corpora for language-model training. No other part of the library depends on it."""

from ledgerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
