"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (by default with the columns
``doc_id``, ``text`` and, where needed, ``source`` or ``lang``) and works on all
of its rows and on whole texts:

- ``mixing``: mix sources to target weights with a cap on repetitions.
- ``decontamination``: find and cut passages of benchmark items.
- ``simhash``: near duplicates by fingerprint distance.
- ``language_id``: language per word and per document.
- ``token_counts``: tokens per document for a subword vocabulary.
- ``quality``: rules that vote on quality, weighted by their estimated accuracy.
- ``secret_scan``: credentials and keys.
- ``toxicity``: toxicity score per sentence and per document.
- ``pii``: personal data, by format and by learned context.
- ``line_dedup``: lines that an earlier document already holds.

``queries`` applies them to a folder of tables.
"""
