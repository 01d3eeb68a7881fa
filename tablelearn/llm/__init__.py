"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column:

- ``html_extraction`` extracts the main content from raw HTML.
- ``quality_rules``, ``quality_classifier``, ``toxicity`` and ``language_id`` score or classify each text.
- ``exact_dedup`` and ``near_dedup`` detect duplicates.
- ``mixing`` resamples sources to target weights.
- ``token_counts`` and ``packing`` count tokens and pack them into training sequences.

``jobs`` applies each operator to a stored table. Nothing else in the library depends on this package.
"""
