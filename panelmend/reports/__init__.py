"""Reports for analysts to review before and after a release. Every report is a DataFrame."""
