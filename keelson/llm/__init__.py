"""Preparation of language-model training data: filtering, deduplication, scoring, mixing, packing.

* ``packing``        - documents into full training sequences (hierarchical best fit)
* ``html_text``      - main text of web pages (tree scoring)
* ``language_id``    - language of a text (words first, character n-grams for unseen words)
* ``lm_scoring``     - log-probability of texts under a log-bilinear model
* ``mixing``         - sources mixed to target weights (Sainte-Lague apportionment)
* ``quality``        - quality rules with cut-offs learned per language and source
* ``token_counts``   - token counts through a cache of text digests
* ``url_filters``    - block and allow lists in a Bloom filter cascade
* ``near_dedup``     - near duplicates by MinHash, banding and connected components
* ``fingerprints``   - order-sensitive document fingerprints
* ``periodic_runs``  - stretches in which a text repeats a phrase (dictionary of basic factors)
* ``simhash_dedup``  - near duplicates by SimHash fingerprints, indexed in Gray order
* ``fill_in_middle`` - texts with their middle moved to the end
* ``jobs``           - the operators applied to the tables ``documents`` and ``pages``

Every operator takes and returns DataFrames.  It reads only the columns named in its arguments, so
further columns of any name neither disturb it nor appear in its result unless stated.
"""
