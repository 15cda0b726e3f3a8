"""Small summary tables for visualizing large datasets in a front end."""
