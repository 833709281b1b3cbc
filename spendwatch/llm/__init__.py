"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole texts:

* ``token_counts``: byte-pair token counts without producing the tokens;
* ``fingerprints``: winnowed document fingerprints and their likeness;
* ``ngram_join``: groups of documents whose word n-grams largely agree;
* ``chat_format``: training examples from conversations, one per reply;
* ``licenses``: known licence texts found by canonical digest;
* ``language_model``: a recurrent language model, trained and applied on Spark;
* ``quality_rules``: threshold rules compiled into one projection;
* ``quality_classifier``: text evidence combined with site-level posteriors;
* ``packing``: fixed-length training sequences with little padding;
* ``mixing``: sources repeated or thinned towards target weights;
* ``embedding_join``: groups of embeddings that nearly equal each other;
* ``whitening``: embeddings as uncorrelated components of unit variance;
* ``collocations``: phrases whose words belong together, per language.

``queries`` holds ready-made jobs over a folder of Parquet tables.
"""
