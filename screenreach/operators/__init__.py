"""DataFrame transformations that turn raw records into a decision for every list entry."""
