"""Declared data model of the enrolment survey.

These are data declarations, not logic: the 53 survey variables with their
type, missing-value code, mandatory flag and code list, and the named column
sets that drive the publication aggregates.  Values here are fixed by the
survey and must not be changed to suit the code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Variable:
    name: str
    kind: str  # "string" or "long"
    missing: object  # missing-value code; None keeps NULL
    mandatory: bool
    codelist: str | None


# The 53 declared survey variables, in declaration order:
# (name, kind, missing code, mandatory, code list).
VARIABLES: tuple[Variable, ...] = tuple(
    Variable(*v)
    for v in [
        ("acabac", "string", "-1", False, "N_ACADEMIE_ET_ASSIMILE"),
        ("anbac", "long", -1, False, None),
        ("bac", "string", "-1", False, "N_BAC"),
        ("bac_rgrp", "string", "-1", False, "N_BAC_REGROUPE_2"),
        ("bac_spe1", "string", "-1", False, "N_SPECIALITE_BAC_2021_SISE"),
        ("bac_spe2", "string", "-1", False, "N_SPECIALITE_BAC_2021_SISE"),
        ("depbac", "string", "-1", False, "N_DEPARTEMENT"),
        ("effectif", "long", -1, True, None),
        ("inspr", "string", None, True, "N_INSCRIPTION_PRINCIPALE"),
        ("nbach", "long", None, False, None),
        ("net", "long", -1, False, None),
        ("cometa", "string", None, True, "LES_COMMUNES"),
        ("comins", "string", None, True, "LES_COMMUNES"),
        ("compos", "string", None, True, "N_BCE_SISE_N"),
        ("etabli", "string", None, False, "PAYSAGE_id"),
        ("etabli_diffusion", "string", None, False, None),
        ("numed", "string", None, False, None),
        ("oppos", "string", "-1", False, "N_OPPOSITION"),
        ("age", "long", -1, True, None),
        ("annais", "long", -1, True, None),
        ("deprespa", "string", "0", False, "N_DEPARTEMENT"),
        ("dipder", "string", "-1", False, "N_DERNIER_DIPLOME_OBTENU"),
        ("nation", "string", "-1", False, "G_PAYS"),
        ("paripa", "string", "-1", False, "G_PAYS"),
        ("pcspar", "string", "99", False, "N_PCS"),
        ("pcspar2", "string", "99", False, "N_PCS"),
        ("sexe", "string", "-1", True, "N_SEXE"),
        ("situpre", "string", "9", False, "N_SITUATION_ANNEE_PRECEDENTE"),
        ("typrepa", "string", "-1", False, "N_TYPE_CLASSE_PREPA_SISE"),
        ("flag_meef", "string", "0", False, "N_MEEF"),
        ("flag_sup", "string", "-1", True, "N_SUP"),
        ("amena", "string", "-1", False, "N_AMENA"),
        ("cursus_lmd", "string", "-1", False, "N_CURSUS"),
        ("cycle", "string", "-1", False, "N_CYCLE_SISE"),
        ("groupe", "string", None, True, "N_GROUPE_DISCIPLINE_SISE"),
        ("nature", "string", "-1", False, "N_NATURE_DIPLOME_SISE"),
        ("niveau_d", "string", None, True, "N_NIVEAU_FORMATION"),
        ("niveau_f", "string", None, True, "N_NIVEAU_FORMATION"),
        ("sectdis", "string", None, True, "DISCIPLINES_SISE"),
        ("typ_dipl", "string", None, True, "N_TYPE_DIPLOME_SISE"),
        ("conv", "string", "-1", False, "N_CONVENTION"),
        ("curpar", "string", "-1", False, "N_AUTRE_CURSUS_SISE"),
        ("degetu", "string", "-1", False, "N_NIVEAU_FORMATION"),
        ("echang", "string", "0", False, "N_PROGRAMME_ECHANGE_INTERNATIO"),
        ("exoins", "string", "-1", False, "N_EXONERATIONS"),
        ("niveau", "string", "0", False, "N_ANNEE_DANS_FORMATION_SISE"),
        ("par_type", "string", "-1", False, "N_PARCOURS_TYPE_SISE"),
        ("regime", "string", "-1", False, "N_REGIME_INSCRIPTION"),
        ("specia", "string", "-1", False, "N_SPECIALISATION"),
        ("specib", "string", "-1", False, "N_SPECIALISATION"),
        ("specic", "string", "-1", False, "N_SPECIALISATION"),
        ("voie", "string", "-1", False, "N_VOIE_LMD"),
        ("diplom", "string", "-1", False, "N_DIPLOME_SISE"),
    ]
)

VARIABLE_NAMES: tuple[str, ...] = tuple(v.name for v in VARIABLES)
BY_NAME: dict[str, Variable] = {v.name: v for v in VARIABLES}
LONG_VARIABLES: tuple[str, ...] = tuple(v.name for v in VARIABLES if v.kind == "long")
STRING_VARIABLES: tuple[str, ...] = tuple(v.name for v in VARIABLES if v.kind == "string")
MANDATORY: tuple[str, ...] = tuple(v.name for v in VARIABLES if v.mandatory)

# Sources expected per start year: (source, first year, last year or None for "up to the latest").
EXPECTED_SOURCES: tuple[tuple[str, int, int | None], ...] = (
    ("inscri", 2004, None),
    ("inge", 2004, None),
    ("priv", 2004, None),
    ("iufm", 2004, 2007),
    ("ens", 2005, None),
    ("mana", 2006, None),
    ("enq26bis", 2016, None),
    ("culture", 2017, None),
)

# Member suffix that marks an extract to ignore.
IGNORED_SUFFIX = "99"

# Sources whose rows are dropped by the institution join when no registry id is known.
SOURCES_NEEDING_ID = ("mana", "culture", "enq26bis")

# Institution dimension rows removed in 2023: (source, original institution code).
DOUBLE_REPORTS_2023 = (("inge", "0932019P"), ("ens", "0753455Y"))

# Base measures of the cube.
OD_VARS_NUM_INIT = ("eff_dei", "eff_ss_cpge", "effectif", "efft", "efft_ss_cpge", "nbach", "nbach_ss_cpge")
# Cube measures.
OD_VARS_NUM = OD_VARS_NUM_INIT + ("bologne", "brics", "ocde_membres", "ue_27")

# Keys of the base cube.
OD_VARIABLES_FIRST = (
    "annee", "annee_universitaire", "attrac_intern", "avance_retard", "bac_rgrp", "cometa", "comui",
    "cursus_lmd", "degetu", "diplom", "dndu", "etabli_ori_uai", "id_paysage", "id_paysage_ed",
    "id_paysage_epe", "id_paysage_epe_etab_compos", "id_paysage_formens", "id_paysage_ing",
    "id_paysage_ing_campus", "id_paysage_iut", "id_paysage_iut_campus", "id_paysage_iut_pole",
    "id_paysage_source", "lmddontbis", "mobilite_intern", "niveau", "optiut", "parcoursbut", "proxbac",
    "proxregbac", "rentree", "sectdis", "sexe", "speciut", "typ_dipl",
)

# Keys of the published `od` roll-up.
OD_VARS_ODOD = (
    "annee", "annee_universitaire", "attrac_intern", "attrac_intern_lib", "attrac_nat_dep_bac",
    "attrac_nat_dep_bac_lib", "attrac_nat_reg_bac", "attrac_nat_reg_bac_lib", "bac", "bac_age",
    "bac_age_lib", "bac_lib", "bac_rgp", "correspondance_iut", "cursus_lmd", "cursus_lmd_lib", "degetu",
    "degetu_lib", "diplome", "diplome_lib", "diplome_rgp", "discipline", "discipline_lib",
    "disciplines_selection", "dn_de", "dn_de_lib", "etablissement_academie", "etablissement_code_commune",
    "etablissement_commune", "etablissement_compos_id_paysage", "etablissement_departement",
    "etablissement_id_academie", "etablissement_id_departement", "etablissement_id_paysage",
    "etablissement_id_paysage_source", "etablissement_id_region", "etablissement_id_uai_source",
    "etablissement_id_uucr", "etablissement_localisation", "etablissement_region", "etablissement_uucr",
    "form_ens_id_paysage", "gd_discipline", "gd_discipline_lib", "implantation_academie",
    "implantation_code_commune", "implantation_commune", "implantation_departement",
    "implantation_id_academie", "implantation_id_departement", "implantation_id_region",
    "implantation_id_uucr", "implantation_localisation", "implantation_region", "implantation_uucr",
    "iut_id_paysage", "mobilite_intern", "mobilite_intern_lib", "niveau", "niveau_lib",
    "operateur_lolf_150", "rentree", "sect_disciplinaire", "sect_disciplinaire_lib", "sexe", "sexe_lib",
    "spec_iut", "spec_iut_lib", "spec_iut_rgp_lib",
)

# Keys of the `od2p` roll-up: the `od` keys plus the sub-structure ids.
OD2_VARS = OD_VARS_ODOD + (
    "id_paysage_ed", "id_paysage_ing", "id_paysage_ing_campus", "id_paysage_iut", "id_paysage_iut_campus",
    "id_paysage_iut_pole",
)

# Keys of the fine dashboard table.
TABLEAU_VARS_SHORT = (
    "attrac_intern", "bac", "bac_age", "cursus_lmd", "degetu", "diplome", "discipline",
    "implantation_id_departement", "etablissement_id_paysage", "gd_discipline", "localisation",
    "mobilite_intern", "niveau", "optiut", "parcoursbut", "rentree", "sect_disciplinaire", "sexe", "spec_iut",
)

# Output column order of the dashboard tables.
VARS_SORT = (
    "RENTREE", "TYPETAB", "ETABLI", "DEPINS", "LOCALISATION", "SEXE", "BAC_RGRP", "BAC_AGE", "NATION_VRAI",
    "MOBILITE_INTERN", "CURSUS_LMD", "DIPLOME", "NIVEAU", "DEGETU", "SPEC_IUT", "OPTIUT", "PARCOURSBUT",
    "SECTDIS", "DISCIPLI", "GDDISC", "UE_27", "OCDE_MEMBRES", "BOLOGNE", "BRICS", "EFFECTIF",
    "EFFECTIF_SANS_CPGE", "NBACH", "NBACH_SANS_CPGE", "EFFECTIF_DEI",
)

# Keys of the diploma summary before sex is folded into two measures.
OD_VARS_DIPLOM = (
    "annee", "annee_universitaire", "correspondance_iut", "cursus_lmd", "cursus_lmd_lib", "degetu",
    "degetu_lib", "discipline", "discipline_lib", "disciplines_selection", "diplom", "diplome",
    "diplome_lib", "diplome_rgp", "dn_de", "dn_de_lib", "etablissement_code_commune",
    "etablissement_id_uai_source", "etablissement_id_paysage", "etablissement_id_paysage_source",
    "etablissement_compos_id_paysage", "etablissement_localisation", "form_ens_id_paysage", "gd_discipline",
    "gd_discipline_lib", "implantation_code_commune", "implantation_localisation", "iut_id_paysage",
    "lmddontbis", "niveau", "niveau_lib", "operateur_lolf_150", "rentree", "sectdis", "sect_disciplinaire",
    "sect_disciplinaire_lib", "sexe", "spec_iut_lib", "spec_iut_rgp_lib", "speciut", "typ_dipl",
)

# Measures of the audit cube.
VARIABLE_ALL_NUM = (
    "ue_27", "ue_28", "bologne", "brics", "eff_dei", "eff_ss_cpge", "effectif", "effectif_cesure", "effs",
    "effs_ss_cpge", "efft", "efft_ss_cpge", "nbach", "nbach_cesure", "nbach_ss_cpge", "ocde_membres",
)

# Descriptive columns of the audit cube (measures excluded).
VARIABLE_ALL_KEYS = (
    "acabac", "age", "age_bac", "amena", "anbac", "annais", "avance", "bac", "bac_rgrp", "bac_rgrp_orig",
    "bac_spe1", "bac_spe2", "cometa", "cometa_orig", "comui", "continent", "conv", "correspondanceiut",
    "curpar", "cursus_lmd", "cycle", "degetu", "depbac", "depins", "deprespa", "dipder", "diplom", "discipli",
    "dndu", "echang", "etabli", "etabli_diffusion", "etabli_ori_uai", "exoins", "flag_meef", "flag_sup",
    "fr_etr", "groupe", "id_paysage", "id_paysage_ed", "id_paysage_epe", "id_paysage_formens",
    "id_paysage_ing", "id_paysage_ing_campus", "id_paysage_iut", "id_paysage_iut_campus",
    "id_paysage_iut_pole", "inspr", "lib_paysage", "lmddont", "lmddontbis", "mobintern", "nation",
    "nation_bac", "nation_vrai", "nature", "nature_orig", "net", "niveau", "niveau_d", "niveau_f",
    "niveaubis", "numed", "ocde_obs", "oppos", "optiut", "outremer", "par_type", "parcoursbut", "paripa",
    "pcspar", "pcspar2", "proxbac", "proximite", "proxreg", "proxregbac", "regime", "regrespa",
    "regrespa16", "rentree", "retard", "sectdis", "sectdis_orig", "sexe", "situpre", "source", "specia",
    "specib", "specic", "speciut", "typ_dipl", "typ_dipl_orig", "typrepa", "ue_euro", "ui", "ur",
    "uucretab", "uucrins", "voie",
)

# Cross-tab dimensions of the teacher-school summary.
XTAB_TEACHER = (
    "sexe", "bac", "bac_age", "attrac_nat_dep_bac", "attrac_intern", "gd_discipline", "discipline",
    "mobilite_intern", "degetu",
)
# Cross-tab dimensions of the institution summary.
XTAB_INSTITUTION = XTAB_TEACHER + ("dn_de", "diplome", "cursus_lmd", "sect_disciplinaire")
# Cross-tab dimensions of the structure summary.
XTAB_STRUCTURE = XTAB_TEACHER + ("dn_de", "diplome", "cursus_lmd", "correspondance_iut")

# Named rename maps used at publication.
RENAME_MAPS: dict[str, dict[str, str]] = {
    "names_vars_num": {
        "eff_ss_cpge": "effectif_sans_cpge",
        "efft": "effectif_total",
        "efft_ss_cpge": "effectif_total_sans_cpge",
        "nbach": "nouv_bachelier",
        "nbach_ss_cpge": "nouv_bachelier_sans_cpge",
        "bologne": "attrac_intern_bologne",
        "brics": "attrac_intern_brics",
        "ocde_membres": "attrac_intern_ocde_membres",
        "ue_27": "attrac_intern_ue_27",
    },
    "names_vars_tableau": {
        "etablissement_id_paysage": "etabli",
        "implantation_id_departement": "depins",
        "bac": "bac_rgrp",
        "attrac_intern": "nation_vrai",
        "sect_disciplinaire": "sectdis",
        "discipline": "discipli",
        "gd_discipline": "gddisc",
        "eff_dei": "effectif_dei",
        "eff_ss_cpge": "effectif_sans_cpge",
        "nbach_ss_cpge": "nbach_sans_cpge",
    },
}

# Renames of identifier columns when the cube gets its geography.
CUBE_ID_RENAMES = {
    "id_paysage": "etablissement_id_paysage",
    "etabli_ori_uai": "etablissement_id_uai_source",
    "id_paysage_epe_etab_compos": "etablissement_compos_id_paysage",
    "id_paysage_formens": "form_ens_id_paysage",
    "id_paysage_source": "etablissement_id_paysage_source",
}

# Alphabet of the institution-code check letter (23 letters, I, O, Q excluded).
UAI_CHECK_LETTERS = "abcdefghjklmnprstuvwxyz"
