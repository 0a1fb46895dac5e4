"""Preparing text corpora for language-model training: quality, copies, leaks, secrets, licences and mixing."""
