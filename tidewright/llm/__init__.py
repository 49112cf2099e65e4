"""Training-data operators: quality, archives, deduplication, contamination, personal data,
language-model scores, chat formatting and sequence packing over tables of documents."""
