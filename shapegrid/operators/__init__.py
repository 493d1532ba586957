"""DataFrame operators that transform raw series into sketches, votes, matches and reports."""
