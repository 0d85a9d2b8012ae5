"""DataFrame transformations that turn saved values into a release."""
