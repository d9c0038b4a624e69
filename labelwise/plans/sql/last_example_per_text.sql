SELECT example_id, split, text, category
FROM golden_examples
QUALIFY row_number() OVER (PARTITION BY text
                           ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END DESC,
                                    example_id DESC) = 1
