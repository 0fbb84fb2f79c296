"""Models trained on human review labels, staff corrections or unlabelled names."""
