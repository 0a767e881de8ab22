"""Jobs for the five supported holidays and their pre-holiday days."""
