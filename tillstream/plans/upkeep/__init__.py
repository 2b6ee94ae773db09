"""Cleanup and refresh jobs for the store and its derived tables."""
