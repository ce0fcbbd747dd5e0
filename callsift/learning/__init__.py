"""Jobs that train lexicons and models on labelled or unlabelled calls."""
