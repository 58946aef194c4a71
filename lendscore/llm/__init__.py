"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:

* ``near_duplicates``     -- groups of documents with nearly the same words;
* ``quality_rules``       -- text statistics and thresholds that adapt to each
  language and source;
* ``quality_classifier``  -- a kernel ridge model of document quality;
* ``toxicity``            -- toxicity by compression distance;
* ``secrets``             -- credentials left in texts and who owns them;
* ``byte_pair_encoding``  -- byte-pair encoding and decoding;
* ``token_counts``        -- token counts of whole texts;
* ``packing``             -- fixed-length training sequences of related texts;
* ``html_text``           -- the main text of web pages;
* ``vector_duplicates``   -- groups of nearly equal embedding vectors;
* ``repeated_runs``       -- passages that repeat themselves word for word;
* ``mixing``              -- sources mixed to target weights;
* ``phrases``             -- phrases whose words hold together.

``jobs`` applies them to a folder of tables.
"""
