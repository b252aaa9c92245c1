"""End-to-end jobs that read their input, transform it and publish their tables atomically."""
