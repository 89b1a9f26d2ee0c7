"""Linear and tree models over the ``features`` array, class weights and cross-validation."""
