SELECT example_id, split, nullif(text, '') AS text, category FROM golden_examples
