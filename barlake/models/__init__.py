"""Models trained on the archive, used to prioritize collection and detect broken feeds."""
