"""Operators that turn a crawl into training data for language models.

Each module holds one operator and the report function that applies it to a
folder of tables. The operators work on whole texts: Spark partitions and
shuffles the work, and numpy does the arithmetic inside a task where Spark has
no expression for it.

* ``language_id``        - language of each text by prediction by partial matching
* ``simhash_duplicates`` - groups of near-duplicate texts by SimHash
* ``substring_dedup``    - removal of passages that repeat anywhere in the corpus
* ``decontamination``    - texts that hold passages of a benchmark
* ``source_mixing``      - resampling of sources to target weights
* ``quality_rules``      - filter rules with thresholds learned per language and source
* ``quality_ranking``    - quality scores learned from preference pairs
* ``toxicity``           - toxicity scores of a convolutional classifier
* ``page_text``          - main text of web pages by minimum cut
* ``web_archive``        - dictionary-compressed WARC archives
* ``filter_audit``       - what each order of a corpus's filters removes, and how they overlap
* ``whitening``          - embeddings whitened along their leading principal components
* ``line_dedup``         - removal of lines that many documents share
"""
