"""Health monitoring for the publisher, topic and ingestion job."""
