"""Streaming jobs that incrementally update stored tables from the upload and admission feeds."""
