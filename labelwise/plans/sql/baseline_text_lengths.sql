SELECT example_id, CAST(coalesce(length(text), 0) AS INTEGER) AS text_len
FROM golden_examples WHERE split = 'train'
