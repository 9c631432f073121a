"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or pages, as functions
from DataFrames to DataFrames; most have a report of ``(spark, tables_dir)`` that
runs it over the whole table:

* ``shingle_join`` -- exact Jaccard similarity join on word shingles
* ``source_mix`` -- sampling sources to target weights
* ``url_rules`` -- allow and block rules for page addresses
* ``token_records`` -- tokenised sequences in length-delimited binary files
* ``decontamination`` -- benchmark items that reappear in documents
* ``revisits`` -- web-archive revisit records resolved to full responses
* ``text_index`` -- exact duplicates through a hash index on shared files
* ``credentials`` -- passwords, keys and tokens in texts
* ``toxicity`` -- toxic documents and the sentences that make them so
* ``licenses`` -- licence notices in texts
* ``merkle_manifest`` -- one digest for a dataset, with a proof for each row
* ``weighted_sampling`` -- fingerprints that tell how similar texts are
* ``periodic_runs`` -- stretches of words that repeat with a period
"""
