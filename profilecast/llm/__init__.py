"""Prepare text corpora for training language models.

Document operators read only ``doc_id`` and ``text``, so other input columns cannot cause name
collisions. They handle edge cases consistently: each input row produces one output row, even if
its ID is null or duplicated; null text is treated as empty; text is never truncated; and an empty
table produces an empty result.
"""
