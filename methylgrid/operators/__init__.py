"""DataFrame operators, from matching sites to regions through to clustering."""
