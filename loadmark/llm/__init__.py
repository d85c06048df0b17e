"""Operators that prepare a text corpus for training a language model.

``quality`` scores documents, ``jaccard`` and ``fingerprints`` detect near-duplicates, ``passages``
removes duplicate passages, ``context_tree`` measures text predictability, and ``mixing`` weights
sources. ``chat`` renders conversations, ``packing`` and ``token_files`` pack and store token IDs,
and ``search`` runs nearest-neighbor vector search. ``queries`` applies them to the sample tables.

Nothing else in the library depends on this package.
"""
