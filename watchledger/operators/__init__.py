"""Generic DataFrame operators that are independent of the media domain and tolerate data skew."""
