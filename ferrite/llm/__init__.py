"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames of documents, pages or
conversations:

* ``quality_rules``  - rule ledger, versioned policies and rule ablations.
* ``exact_dedup``    - equal texts, found through a Bloom filter of repeated digests.
* ``simhash``        - near copies by fingerprints a few bits apart.
* ``mixing``         - sources mixed to target weights in fixed-length blocks.
* ``bpe``            - byte-pair encoding over certain cuts, and decoding.
* ``token_counts``   - tokens per document without keeping any ids.
* ``chat``           - conversations folded from event logs and rendered with a loss mask.
* ``html_text``      - the main text of web pages by composite text density.
* ``quality_model``  - quality scores from compression with labelled dictionaries.
* ``warc``           - web archives written and reassembled.
* ``whitening``      - embeddings turned into uncorrelated components of unit variance.
* ``containment``    - fingerprints that tell how much of one text stands in another.
* ``lexical_search`` - the best documents for each query, exact scores by descending bounds.

``jobs`` applies them to the tables of a folder.
"""
