"""Jobs for the currency quote, lyrics and weather web services and their response log."""
