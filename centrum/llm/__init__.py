"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface; ``queries`` applies
them to the project's tables.  Nothing outside this package imports it.

* ``repeats``         - repeated passages, found with a run-length BWT index
* ``toxicity``        - misspelling-tolerant lexicon matching with context scores
* ``decontamination`` - benchmark passages in training text, by spaced seeds
* ``similarity``      - documents joined on n-gram Jaccard similarity
* ``language``        - language identification with error-correcting codes
* ``warc``            - a data source for WARC archives
* ``neighbours``      - nearest vectors through an inverted multi-index
* ``quality``         - a quadratic discriminant over document statistics
* ``hmm``             - a hidden Markov language model
* ``bpe``             - byte-pair encoding and decoding
* ``pieces``          - SentencePiece encoding and decoding by backtracking
* ``resampling``      - documents drawn by their likeness to a target collection
* ``filter_audit``    - what text filters remove in every order
"""
