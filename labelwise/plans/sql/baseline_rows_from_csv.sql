SELECT nullif(text, '') AS text, category FROM golden_examples WHERE split = 'train'
