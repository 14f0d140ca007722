{{analyses/headline_figures}}
