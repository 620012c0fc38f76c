"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames and the job that applies it to
the ``documents`` (or ``conversations``) table of a data folder:

* ``mixing``          mix sources to target weights by Pareto order sampling
* ``language_id``     language identification by cross-parsing
* ``perspectives``    render dialogues from each participant's point of view
* ``substring_dedup`` remove passages that stand earlier in the corpus
* ``license_scan``    find licence notices by diagonal voting
* ``minhash``         one-permutation MinHash fingerprints
* ``ngram_quality``   Kneser-Ney character model with per-language thresholds
* ``simhash``         near-duplicate groups by SimHash
* ``token_rollups``   token totals kept up to date by signed changes
* ``decontaminate``   find benchmark passages in documents
* ``ranked_search``   find the documents that match a text best
* ``token_alignment`` align the tokens of two tokenizers
* ``repeated_strings`` remove byte strings that stand more than once

``word_arrays`` holds what several of them share.
"""
