"""The retail order warehouse composed from the library's operators."""
